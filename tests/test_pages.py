"""Tests for response envelope parsing and pagination audits. The malformed response bodies are synthetic."""

from reliefledger.sources.envelopes import RECORDS_KEY, parse_pages, explode_records
from reliefledger.sources.landed import FEED_PAGES
from reliefledger.sources.page_runs import audit_runs, read_reachable_records
from tests.builders import (
    collect_by_key,
    collect_column_by_key,
    make_envelope,
    make_df,
    page,
    records,
)


def read_records(spark, records_json):
    pages_df = make_df(
        spark, FEED_PAGES, [page(1, f'{{"{RECORDS_KEY}": [{records_json}]}}')]
    )
    return collect_by_key(explode_records(parse_pages(pages_df)), "position")


def test_body_must_be_single_valid_json_object(spark):
    valid_bodies = [
        "{}",
        ' {"a": 1, "a": 2}\r\n',
        f'{{"{RECORDS_KEY}": null}}',
        f'{{"{RECORDS_KEY}": {{"a": [1]}}}}',
    ]
    invalid_bodies = [
        None,
        "",
        " ",
        "[{}]",
        '"{}"',
        "7",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
    ]
    invalid_bodies += [
        '{"a": 01e5}',
        '{"a": 1.e5}',
        '{"a": 1e}',
        '{"a": 1e5, "b',
        '{"a": 1, 1e5: 2}',
        '{"a": [1e5,]}',
    ]
    pages_df = make_df(
        spark,
        FEED_PAGES,
        [
            page(page_id, body)
            for page_id, body in enumerate(valid_bodies + invalid_bodies)
        ],
    )
    assert collect_column_by_key(
        parse_pages(pages_df), "problem", "body"
    ) == dict.fromkeys(valid_bodies) | dict.fromkeys(invalid_bodies, "bad_json")


def test_http_status_is_checked_before_body(spark):
    pages_df = make_df(
        spark,
        FEED_PAGES,
        [page(1, records(2), status=status) for status in (None, 200, 399, 400)],
    )
    assert collect_column_by_key(
        parse_pages(pages_df), "record_count", "http_status"
    ) == {None: 0, 200: 2, 399: 2, 400: 0}


def test_values_are_parsed_losslessly(spark):
    row = read_records(
        spark,
        r'{"pwNumber": 123456789012345678901234567890, "projectAmount": 9999999999999999.99,'
        r' "county": "café \"x\"\t😀", "hash": "first", "hash": " nan", "projectSize": true}',
    )[0]
    assert row.pw_number == "123456789012345678901234567890"
    assert row.project_amount == "9999999999999999.99"
    assert (row.county, row.hash_value, row.project_size) == (
        'café "x"\t😀',
        " nan",
        "true",
    )


def test_preserves_numbers_exceeding_double_limits_and_number_like_strings(spark):
    digits = "1234567890" * 6
    edge_case_json = (
        rf'{{"county": ":{digits},", "hash": "\":1e5,\\", "pwNumber" : -{digits}, "projectAmount": 1e400,'
        ' "totalObligated":123456789012345678e-2}'
    )
    row = read_records(
        spark, ", ".join(['{"a": 1, "b": "c"}'] * 5000 + [edge_case_json])
    )[5000]
    assert (row.pw_number, row.project_amount, row.total_obligated) == (
        f"-{digits}",
        "1e400",
        "123456789012345678e-2",
    )
    assert (row.county, row.hash_value) == (f":{digits},", '":1e5,\\')


def test_preserves_numbers_in_nested_values(spark):
    nested_values = [
        '{"a":1e3}',
        "[1e400]",
        f'[1,-2.5E-7,{"9" * 50},"1e3",{{"b":[0e0,null]}}]',
        '{"c":"[1e3]"}',
    ]
    rows = read_records(
        spark,
        ", ".join(
            [*(f'{{"county": {value}, "hash": 1e2}}' for value in nested_values), "1e9"]
        ),
    )
    assert [
        (rows[position].county, rows[position].hash_value) for position in range(4)
    ] == [(value, "1e2") for value in nested_values]
    assert rows[4].county is None


def test_field_names_match_case_sensitively_at_top_level_only(spark):
    rows = read_records(
        spark,
        r'{"COUNTY": "a", "x": {"county": "b"}}, 5, null, "{\"county\": 1}", {"county": "c"}',
    )
    assert [rows[position].county for position in range(5)] == [
        None,
        None,
        None,
        None,
        "c",
    ]


def test_audit_reports_each_end_reason(spark):
    second_pages = {
        1: page(11, records(7), 100, 1),
        2: page(12, [], 100, 2),
        3: page(13, records(100), 200, 3),
        4: page(14, records(100), 100, 4, status=503),
        5: page(15, make_envelope(records(100))[:-1], 100, 5),
    }
    first_and_unreachable_pages = [
        page(run_id + offset, records(100), offset, run_id)
        for run_id in second_pages
        for offset in (0, 300)
    ]
    audit_by_run = collect_by_key(
        audit_runs(
            make_df(
                spark,
                FEED_PAGES,
                [*second_pages.values(), *first_and_unreachable_pages],
            )
        ),
        "run_id",
    )
    assert [tuple(audit_by_run[run_id]) for run_id in second_pages] == [
        (1, 3, 2, 107, "short", True, None),
        (2, 3, 1, 100, "empty", True, None),
        (3, 3, 1, 100, "missing", False, 100),
        (4, 3, 1, 100, "http_error", False, 100),
        (5, 3, 1, 100, "bad_json", False, 100),
    ]


def test_audit_uses_latest_fetch_per_offset(spark):
    pages = [
        page(1, records(100)),
        page(2, None, 100, status=None),
        page(3, records(2), 100),
    ]
    assert tuple(audit_runs(make_df(spark, FEED_PAGES, pages)).first()) == (
        1,
        3,
        2,
        102,
        "short",
        True,
        None,
    )


def test_scan_warns_on_malformed_page_and_skips_later_pages(spark, caplog):
    pages = [page(1, records(100)), page(2, "<html>", 100), page(3, records(5), 200)]
    assert sorted(
        collect_by_key(
            read_reachable_records(make_df(spark, FEED_PAGES, pages)), "feed_offset"
        )
    ) == list(range(100))
    assert "{'bad_json': 1}" in caplog.text
