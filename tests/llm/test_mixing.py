"""Tests for mixing sources to target weights."""

import math
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from reliefledger.llm.mixing import (
    with_size_and_quality,
    plan_mix,
    repeat_rows,
    compute_source_targets,
)
from reliefledger.llm.queries import source_mix
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    make_df,
    collect_sorted,
    junk,
    prose,
    read_rows,
    make_df_from_texts,
    make_documents_with_invalid_ids,
    with_conflicting_columns,
)


def reference_capped_targets(sizes, scale=1.5, max_epochs=2):
    """Compute per-source targets by capping and redistributing the excess until no source exceeds its cap."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((3, 1, 2))
        )
    )
    caps = {source: max_epochs * size for source, size in sizes.items()}
    capped_targets = {}
    while weights:
        rate = (scale * sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        newly_capped = {
            source: caps[source]
            for source, weight in weights.items()
            if rate * weight > caps[source]
        }
        if not newly_capped:
            return capped_targets | {
                source: rate * weight for source, weight in weights.items()
            }
        capped_targets |= newly_capped
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in newly_capped
        }
    return capped_targets


def test_source_totals_are_within_half_a_document_of_target(spark, corpus_dir):
    sizes_by_source = defaultdict(dict)
    for row in read_rows(corpus_dir):
        sizes_by_source[row["source"]][row["doc_id"]] = len(
            (row["text"] or "").encode().split()
        )
    targets = reference_capped_targets(
        {source: sum(sizes.values()) for source, sizes in sizes_by_source.items()}
    )

    rows = source_mix(spark, corpus_dir).collect()
    expected = [
        (doc_id, size, sum(sizes.values()), float(targets[source]))
        for source, sizes in sizes_by_source.items()
        for doc_id, size in sizes.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    for source, sizes in sizes_by_source.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(sizes.values()) / 2 + 1e-6
        )
        assert max(row.copies for row in source_rows) <= min(
            2, min(row.copies for row in source_rows) + 1
        )


@pytest.mark.parametrize("scale", [0.2, 1.5, 1.99, 3.0])
def test_targets_match_reference_for_thousands_of_sources(spark, scale):
    sizes = {None: 500_000, **{f"s{i}": i**2 % 1013 for i in range(2000)}}
    sizes_df = spark.createDataFrame(list(sizes.items()), "source string, size long")
    actual = {
        row.source: row.target
        for row in compute_source_targets(sizes_df, (3, 1, 2), scale, 2).collect()
    }
    assert actual == pytest.approx(reference_capped_targets(sizes, scale))


def test_last_epoch_sampling_is_quality_weighted_and_deterministic(spark):
    docs_df = spark.range(12_000).selectExpr(
        "id AS doc_id", "'hot' AS source", "1 AS size", "id % 3 * 2D AS quality"
    )
    plans = [
        plan_mix(df, [1], scale=1.3, max_epochs=2)
        for df in (docs_df, docs_df.repartition(7))
    ]
    assert collect_sorted(plans[0]) == collect_sorted(plans[1])
    sampling_rates = {
        row.quality: row[1] - 1
        for row in plans[0].groupBy("quality").avg("copies").collect()
    }
    # P(sampling key < t) = 1 - exp(-quality * t), so doubling the quality doubles the exponent.
    assert math.log(1 - sampling_rates[4]) / math.log(
        1 - sampling_rates[2]
    ) == pytest.approx(2, rel=0.1)
    assert sampling_rates[0] == 0


def test_named_weights_exclude_unlisted_sources(spark):
    docs_df = spark.range(300).selectExpr(
        "id AS doc_id", "array('a', 'b', NULL)[id % 3] source", "2 size", "1 quality"
    )
    mixed_df = repeat_rows(
        plan_mix(docs_df, {"a": 5, None: 1, "absent": 9}, max_epochs=3)
    )
    expected = {("a", 0): 100, ("a", 1): 100, ("a", 2): 50, (None, 0): 50}
    assert Counter((row.source, row.epoch) for row in mixed_df.collect()) == expected
    assert "hashpartitioning" not in get_physical_plan(mixed_df)


def test_prose_has_higher_quality_weight_than_junk(spark):
    prose_row, junk_row, null_row = collect_sorted(
        with_size_and_quality(make_df_from_texts(spark, [prose(0), junk(0), None]))
    )
    assert (
        prose_row.quality,
        junk_row.quality,
        null_row.quality,
        null_row["size"],
    ) == (1, 0, 0, 0)


def test_preserves_duplicate_rows_null_ids_and_extra_columns(spark):
    sized_df = with_size_and_quality(
        with_conflicting_columns(make_df(spark, make_documents_with_invalid_ids()))
    )
    mixed_df = repeat_rows(
        plan_mix(sized_df.filter("size > 0"), [1], scale=2, max_epochs=2)
    )
    preserved_columns = ["doc_id", "text", "key", "row", "draw", "`a.b`"]
    assert_same_rows(
        mixed_df.select(*preserved_columns).collect(),
        sized_df.filter("size > 0").select(*preserved_columns).collect() * 2,
    )
