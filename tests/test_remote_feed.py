"""Tests for fetching the paginated feed, using a fake HTTP transport instead of the network."""

import io
import json
import urllib.error
from types import SimpleNamespace
from urllib.parse import parse_qs, urlsplit

import pytest
from reliefledger.sources import remote_feed
from reliefledger.sources.envelopes import RECORDS_KEY
from reliefledger.sources.page_runs import audit_runs, read_reachable_records
from reliefledger.sources.remote_feed import RemoteFeed, http_get, land_run, resume_run
from tests.builders import collect_column_by_key, make_envelope, records

URL = "https://feed.invalid/projects"


def make_fake_feed(record_count, lanes=1, failing_offset=None):
    def fake_get(url, timeout):
        query_params = parse_qs(urlsplit(url).query)
        offset = int(query_params["$skip"][0])
        limit = int(query_params["$top"][0])
        if offset == failing_offset:
            return 503, "<html>Back shortly</html>"
        page_records = [
            {"disasterNumber": 1, "pwNumber": pw_number}
            for pw_number in range(offset, min(offset + limit, record_count))
        ]
        return 200, json.dumps({RECORDS_KEY: page_records})

    return RemoteFeed(URL, lanes=lanes, pause=0, wave_pages_per_lane=2, get=fake_get)


@pytest.mark.parametrize(
    ("size", "lanes", "requests"),
    [(0, 1, 1), (99, 1, 1), (100, 1, 2), (250, 1, 3), (950, 4, 13)],
)
def test_every_record_is_fetched_once(spark, tmp_path, size, lanes, requests):
    pages_df = land_run(spark, make_fake_feed(size, lanes), str(tmp_path / "pages"))
    assert pages_df.count() == requests
    assert collect_column_by_key(
        read_reachable_records(pages_df), "pw_number", "feed_offset"
    ) == {offset: str(offset) for offset in range(size)}


def test_incomplete_run_resumes_from_failed_offset(spark, tmp_path):
    landing_dir = str(tmp_path / "pages")
    land_run(spark, make_fake_feed(10), landing_dir)
    failed_run = audit_runs(
        land_run(spark, make_fake_feed(650, lanes=3, failing_offset=200), landing_dir)
    ).first()
    assert (failed_run.run_id, failed_run.end_reason, failed_run.resume_offset) == (
        2,
        "http_error",
        200,
    )

    resumed_run = audit_runs(
        resume_run(spark, make_fake_feed(650, lanes=3), landing_dir, 2)
    ).first()
    assert (resumed_run.is_complete, resumed_run.records_read) == (True, 650)
    page_ids = [row.page_id for row in spark.read.parquet(landing_dir).collect()]
    assert len(set(page_ids)) == len(page_ids)


@pytest.mark.parametrize(
    ("answers", "waits", "statuses"),
    [
        ([(200, make_envelope(records(100))), (200, "{}")], [1], [200, 200]),
        ([(None, None), (429, ""), (200, "{}")], [2, 4], [200]),
        ([(200, '{"cut'), (500, ""), (503, "")], [2, 4], [503]),
        ([(404, "")], [], [404]),
    ],
)
def test_fetch_lane_throttles_and_retries_with_backoff(
    monkeypatch, answers, waits, statuses
):
    sleep_calls = []
    requests = []
    responses = iter(answers)
    monkeypatch.setattr(remote_feed, "time", SimpleNamespace(sleep=sleep_calls.append))

    def fake_get(url, timeout):
        requests.append((url, timeout))
        return next(responses)

    assert [
        response["http_status"]
        for response in RemoteFeed(URL, get=fake_get).fetch_lane(0)
    ] == statuses
    assert sleep_calls == waits
    assert requests[0] == (f"{URL}?$top=100&$skip=0", 30)


def test_http_get_returns_failures_without_raising(monkeypatch, tmp_path):
    (tmp_path / "page.json").write_text("{}")
    assert http_get((tmp_path / "page.json").as_uri(), 1) == (200, "{}")
    assert http_get((tmp_path / "absent.json").as_uri(), 1) == (None, None)

    def raise_rate_limit_error(url, timeout):
        raise urllib.error.HTTPError(
            url, 429, "Too Many Requests", {}, io.BytesIO(b"slow down")
        )

    monkeypatch.setattr(remote_feed.urllib.request, "urlopen", raise_rate_limit_error)
    assert http_get(URL, 1) == (429, "slow down")
