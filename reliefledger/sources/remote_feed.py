"""Fetch the paginated remote feed on the executors and write its raw pages to the landing directory.

The feed does not report a total count, so lane (parallel fetch task) ``i`` of ``n`` requests pages
``i``, ``i + n``, ``i + 2n`` and so on until a page is not full. Responses are stored unmodified,
including failures, and all later processing reads the landed pages instead of refetching them.

Pages are written in waves, each with a bounded number of pages per lane. Losing an executor therefore
refetches at most one wave for its lanes, and a run can resume from the last written wave after an
application failure.
"""

from __future__ import annotations

import http.client
import itertools
import json
import logging
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema

from reliefledger.sources.envelopes import PAGE_SIZE, RECORDS_KEY
from reliefledger.sources.landed import FEED_PAGES
from reliefledger.sources.page_runs import audit_runs
from reliefledger.storage.files import ClusterPath

log = logging.getLogger(__name__)

# This is the only Python code that runs in tasks. Pickle it by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# HTTP status and body, both None if no response was received.
PageResponse = tuple[int | None, str | None]

_PAGES_PER_BATCH = 32
_RESPONSE_SCHEMA = pa.schema(
    {
        "page_offset": pa.int64(),
        "fetched_at": pa.timestamp("us"),
        "http_status": pa.int32(),
        "body": pa.string(),
        "is_full": pa.bool_(),
    }
)


def http_get(url: str, timeout: float) -> PageResponse:
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.status or http.client.OK, response.read().decode(
                errors="replace"
            )
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode(errors="replace")
    except (OSError, http.client.HTTPException):
        return None, None


@dataclass(frozen=True)
class RemoteFeed:
    """Client for the feed endpoint, with rate limit and retry settings.

    Each of the ``lanes`` waits ``pause`` seconds between requests, so the source receives at most
    ``lanes / pause`` requests per second. Timeouts, throttled requests, server errors and malformed
    bodies are retried with exponential backoff, up to ``attempts`` requests in total.
    """

    url: str
    lanes: int = 4
    timeout: float = 30.0
    pause: float = 1.0
    attempts: int = 3
    wave_pages_per_lane: int = 500
    records_key: str = RECORDS_KEY
    get: Callable[[str, float], PageResponse] = http_get

    @property
    def wave_records(self) -> int:
        return self.lanes * self.wave_pages_per_lane * PAGE_SIZE

    def page_url(self, offset: int) -> str:
        return f"{self.url}{'&' if '?' in self.url else '?'}$top={PAGE_SIZE}&$skip={offset}"

    def fetch_lane(self, first_offset: int) -> Iterator[dict]:
        """Yield one lane's responses for one wave, stopping after the first that is not a full page."""
        for offset in range(
            first_offset, first_offset + self.wave_records, self.lanes * PAGE_SIZE
        ):
            status, body, record_count = self._fetch_page(offset)
            fetched_at = datetime.now(timezone.utc).replace(tzinfo=None)
            is_full = (record_count or 0) >= PAGE_SIZE
            yield dict(
                zip(_RESPONSE_SCHEMA.names, (offset, fetched_at, status, body, is_full))
            )
            if not is_full:
                return
            time.sleep(self.pause)

    def _fetch_page(self, offset: int) -> tuple[int | None, str | None, int | None]:
        for attempt in itertools.count(1):
            status, body = self.get(self.page_url(offset), self.timeout)
            record_count = (
                self._count_records(body)
                if status is not None and status < 400
                else None
            )
            is_non_retryable = (
                status in range(400, 500) and status != http.client.TOO_MANY_REQUESTS
            )
            if record_count is not None or is_non_retryable or attempt >= self.attempts:
                return status, body, record_count
            time.sleep(self.pause * 2**attempt)

    def _count_records(self, body: str | None) -> int | None:
        """Return the number of records in a response body, or None if it is not a JSON object."""
        try:
            records = json.loads(body).get(self.records_key)
        except (ValueError, TypeError, AttributeError):
            return None
        return len(records) if isinstance(records, list) else 0


def land_run(spark: SparkSession, feed: RemoteFeed, landing_dir: str) -> DataFrame:
    """Fetch the whole feed as a new run, append it to ``landing_dir`` and return its landed pages."""
    last_run_id, last_page_id = _get_max_ids(spark, landing_dir)
    _land_waves(
        spark, feed, landing_dir, last_run_id + 1, last_page_id + 1, first_offset=0
    )
    return _read_landed_run(spark, landing_dir, last_run_id + 1)


def resume_run(
    spark: SparkSession, feed: RemoteFeed, landing_dir: str, run_id: int
) -> DataFrame:
    """Fetch the remaining pages of an interrupted run and return all of its landed pages."""
    audit = audit_runs(_read_landed_run(spark, landing_dir, run_id)).first()
    if audit is None:
        raise LookupError(f"There is no run {run_id} in {landing_dir}")
    if not audit.is_complete:
        _, last_page_id = _get_max_ids(spark, landing_dir)
        _land_waves(
            spark, feed, landing_dir, run_id, last_page_id + 1, audit.resume_offset
        )
    return _read_landed_run(spark, landing_dir, run_id)


def _land_waves(
    spark: SparkSession,
    feed: RemoteFeed,
    landing_dir: str,
    run_id: int,
    first_page_id: int,
    first_offset: int,
) -> None:
    page_id = expr(f"(page_offset - {first_offset:d}) div {PAGE_SIZE}") + first_page_id
    for wave_offset in itertools.count(first_offset, feed.wave_records):
        observation = Observation()
        responses = _fetch_wave(spark, feed, wave_offset).observe(
            observation, bool_and("is_full").alias("all_full")
        )
        pages = responses.withColumns({"page_id": page_id, "run_id": lit(run_id)}).to(
            FEED_PAGES.schema
        )
        pages.write.parquet(landing_dir, mode="append")
        log.info("Landed the pages of run %d from offset %d", run_id, wave_offset)
        if not observation.get["all_full"]:
            return


def _fetch_wave(spark: SparkSession, feed: RemoteFeed, first_offset: int) -> DataFrame:
    def fetch_lanes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lane in batch["id"].to_pylist():
                responses = feed.fetch_lane(first_offset + lane * PAGE_SIZE)
                while chunk := list(itertools.islice(responses, _PAGES_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(chunk, _RESPONSE_SCHEMA)

    lanes = spark.range(feed.lanes, numPartitions=feed.lanes)
    return lanes.mapInArrow(
        fetch_lanes, from_arrow_schema(_RESPONSE_SCHEMA, prefer_timestamp_ntz=True)
    )


def _read_landed_run(spark: SparkSession, landing_dir: str, run_id: int) -> DataFrame:
    return (
        spark.read.schema(FEED_PAGES.schema)
        .parquet(landing_dir)
        .where(col("run_id") == run_id)
    )


def _get_max_ids(spark: SparkSession, landing_dir: str) -> tuple[int, int]:
    if not ClusterPath(spark, landing_dir).exists():
        return 0, 0
    landed = spark.read.schema(FEED_PAGES.schema).parquet(landing_dir)
    last_run_id, last_page_id = landed.agg(F.max("run_id"), F.max("page_id")).first()
    return last_run_id or 0, last_page_id or 0
