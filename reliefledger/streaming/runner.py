"""Run streaming jobs that write to a warehouse with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, struct
from pyspark.sql.streaming import StreamingQuery

from reliefledger.session import STATE_SETTINGS, apply_default_settings
from reliefledger.storage.scratch import staged
from reliefledger.storage.warehouse import Release, Snapshot, Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, ``rows``, and the function that applies each micro-batch to the warehouse.

    A batch's changes and its id are committed in one release. Spark replays the last batch if it
    stopped before checkpointing the commit, and the stored id prevents applying it twice. The
    checkpoint is stored in the warehouse directory so the two stay in sync. Table versions superseded
    by this job expire after the ``grace`` period, which lets in-flight readers finish.
    """

    warehouse: Warehouse
    name: str
    rows: DataFrame
    apply_batch: Callable[[Release, DataFrame], object]
    stateful: bool = False
    grace: timedelta = timedelta(hours=1)

    def catch_up(self) -> Snapshot:
        """Process all available data, then stop and return a warehouse snapshot."""
        self._start(availableNow=True).awaitTermination()
        return self.warehouse.snapshot()

    def start(self, trigger_interval: str = "1 minute") -> StreamingQuery:
        """Process new data every ``trigger_interval`` until the returned query is stopped."""
        return self._start(processingTime=trigger_interval)

    def _start(self, **trigger) -> StreamingQuery:
        apply_default_settings(self.rows.sparkSession, STATE_SETTINGS)
        return (
            self.rows.writeStream.outputMode("update")
            .option(
                "checkpointLocation", f"{self.warehouse.root}/_checkpoints/{self.name}"
            )
            .foreachBatch(self._publish)
            .trigger(**trigger)
            .start()
        )

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        # State advances only when a batch is fully materialized. Staging does that once, even for a replayed batch.
        batch_context = (
            staged(self.warehouse.spark, batch_df, "batch")
            if self.stateful
            else nullcontext(batch_df)
        )
        with batch_context as df:
            if self.warehouse.snapshot().last_batch(self.name) < batch_id:
                with self.warehouse.release() as release:
                    self.apply_batch(release, df)
                    release.include_batch(self.name, batch_id)
                self.warehouse.expire(self.grace)


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one complete row per key, in the micro-batch where the key first appears. The job must be stateful.

    ``dropDuplicates`` would shuffle every duplicate of a hot key to one task, whereas an aggregation combines
    them map-side first. ``current_timestamp`` is constant within a batch, including on replay, so a key
    is new if and only if all its rows so far have the same batch timestamp.
    """
    value_columns = [name for name in stream_df.columns if name not in keys]
    aggregated_df = (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(
            (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"),
            *([F.min(struct(*value_columns)).alias("_row")] if value_columns else []),
        )
    )
    return aggregated_df.filter("_is_new").select(
        *keys, *(f"_row.{name}" for name in value_columns)
    )
