"""Skew-tolerant running sums and lag/lead values for groups of any size.

A Spark window processes each group in a single task. ``SlicedWindow`` splits hot groups into ordered
slices, evaluates the window within each slice and combines the results using a one-row summary per slice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    asc,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    from_json,
    get,
    last,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from reliefledger.operators.skew import HotKeys, null_safe_join, key_hash

# Rows sampled per slice when choosing boundaries. A larger sample gives more evenly sized slices.
SAMPLES_PER_SLICE = 20
# Caps the sample size and the broadcast summaries. Beyond this limit, slices grow in size rather than number.
MAX_SLICES = 2**14 - 1


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by ``keys`` and sorted ascending by ``order``, which must be unique within a group.

    Without slice boundaries (``cuts``) this is a regular window, suitable for groups known to be small.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: _SliceBoundaries | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        hot: HotKeys | None = None,
    ) -> SlicedWindow:
        """Choose slice boundaries from ``df``. Results are exact regardless of the boundaries.

        The window can therefore be fitted on a table that is cheap to scan and applied to data derived from it.
        """
        hot = HotKeys.find(df, keys) if hot is None else hot
        position = struct(key_hash(keys).alias("_group"), *order)
        return cls(
            tuple(keys),
            tuple(order),
            _SliceBoundaries.choose(df, position, hot) if hot else None,
        )

    def apply(
        self,
        df: DataFrame,
        *,
        sums: Mapping[str, Column] | None = None,
        totals: Mapping[str, Column] | None = None,
        before: Mapping[str, Column] | None = None,
        after: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add window columns, specified as mappings from output column name to input expression.

        ``sums`` are running sums including the current row and ``totals`` are group totals; both treat
        null as 0. ``before`` and ``after`` give the nearest preceding and following non-null value.
        """
        columns = [
            *(
                _SlicedSum(name, value, whole=False)
                for name, value in (sums or {}).items()
            ),
            *(
                _SlicedSum(name, value, whole=True)
                for name, value in (totals or {}).items()
            ),
            *(
                _SlicedNeighbour(name, value, later=False)
                for name, value in (before or {}).items()
            ),
            *(
                _SlicedNeighbour(name, value, later=True)
                for name, value in (after or {}).items()
            ),
        ]
        if self.cuts is None:
            return df.withColumns(
                {
                    column.name: column.within(self.keys, self.order)
                    for column in columns
                }
            )

        slice_keys = [*self.keys, "_slice"]
        summary_df = (
            self.cuts.with_slice(df.filter(self.cuts.is_split))
            .groupBy(*slice_keys)
            .agg(*(column.summary(self.order).alias(column.name) for column in columns))
        )
        carry_df = summary_df.select(
            *slice_keys, struct(*(c.carry(self.keys) for c in columns)).alias("_carry")
        )
        partial_df = self.cuts.with_slice(df).withColumns(
            {c.name: c.within(slice_keys, self.order) for c in columns}
        )
        # Safe to broadcast: only groups with a boundary are sliced, so there are at most two summaries per boundary.
        joined_df = null_safe_join(partial_df, broadcast(carry_df), slice_keys, "left")
        return joined_df.withColumns(
            {column.name: column.finish() for column in columns}
        ).drop("_slice", "_carry")


@dataclass(frozen=True)
class _SlicedSum:
    """A window sum: the partial sum within the row's slice plus the totals of the other slices in its frame."""

    name: str
    value: Column
    whole: bool

    def within(self, keys: Sequence[str], order: Sequence[str]) -> Column:
        return self._over(self.value, keys, order)

    def summary(self, order: Sequence[str]) -> Column:
        return coalesce(F.sum(self.value), lit(0))

    def carry(self, keys: Sequence[str]) -> Column:
        slice_total = col(self.name)
        return (self._over(slice_total, keys, ["_slice"]) - slice_total).alias(
            self.name
        )

    def finish(self) -> Column:
        return col(self.name) + coalesce(f"_carry.{self.name}", lit(0))

    def _over(self, value: Column, keys: Sequence[str], order: Sequence[str]) -> Column:
        frame_end = Window.unboundedFollowing if self.whole else Window.currentRow
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return coalesce(F.sum(value).over(window), lit(0))


@dataclass(frozen=True)
class _SlicedNeighbour:
    """A lag or lead that ignores nulls, falling back from the row's slice to the nearest slice with a value."""

    name: str
    value: Column
    later: bool

    def within(self, keys: Sequence[str], order: Sequence[str]) -> Column:
        return last(self.value, ignorenulls=True).over(
            _preceding_or_following_window(keys, order, self.later)
        )

    def summary(self, order: Sequence[str]) -> Column:
        agg_func = min_by if self.later else max_by
        return agg_func(self.value, when(self.value.isNotNull(), struct(*order)))

    def carry(self, keys: Sequence[str]) -> Column:
        return (
            last(self.name, ignorenulls=True)
            .over(_preceding_or_following_window(keys, ["_slice"], self.later))
            .alias(self.name)
        )

    def finish(self) -> Column:
        return coalesce(self.name, f"_carry.{self.name}")


def _preceding_or_following_window(
    keys: Sequence[str], order: Sequence[str], following: bool
) -> WindowSpec:
    """Return an expanding window over the preceding or following rows, which Spark evaluates in a single pass."""
    direction = desc if following else asc
    return (
        Window.partitionBy(*keys)
        .orderBy(*map(direction, order))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


@dataclass(frozen=True)
class _SliceBoundaries:
    """A constant, sorted array of up to ``limit`` values of ``position``, each marking the start of a slice."""

    position: Column
    values: Column
    limit: int

    @classmethod
    def choose(cls, df: DataFrame, position: Column, hot: HotKeys) -> _SliceBoundaries:
        """Choose boundaries that split hot rows evenly, using a sample whose size depends only on the slice count."""
        slice_count = min(sum(hot.parts.values()), MAX_SLICES)
        positions_df = df.filter(hot.is_hot).select(position.alias("position"))
        sample_df = positions_df.sample(
            fraction=min(1.0, SAMPLES_PER_SLICE * slice_count / hot.rows), seed=0
        )
        step = ceil(count("*") / slice_count)
        sorted_df = sample_df.agg(
            sort_array(collect_list("position")).alias("drawn"), step.alias("step")
        )
        boundaries_json = sorted_df.select(
            to_json(F.filter("drawn", lambda _, index: index % col("step") == 0))
        ).first()[0]
        return cls(
            position,
            from_json(
                lit(boundaries_json),
                ArrayType(positions_df.schema["position"].dataType),
            ),
            slice_count,
        )

    @property
    def is_split(self) -> Column:
        """Whether the row's group contains a slice boundary."""
        return array_contains(
            array_distinct(self.values["_group"]), self.position["_group"]
        )

    def with_slice(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``: the number of boundaries at or before the row, or null if its group is not split."""
        # Bind the position to a lambda argument so it is evaluated once, not at every binary search step.
        slice_index = transform(array(self.position), self._search)[0]
        return df.withColumn("_slice", when(self.is_split, slice_index))

    def _search(self, position: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            return when(
                get(self.values, index + stride - 1) <= position, index + stride
            ).otherwise(index)

        strides = lit([2**power for power in reversed(range(self.limit.bit_length()))])
        return aggregate(strides, lit(0), advance)
