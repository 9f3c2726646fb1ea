"""Unit tests for column expressions. The malformed input strings are synthetic."""

import random
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql.functions import col

from reliefledger.functions import dates, money
from reliefledger.functions.fingerprint import row_fingerprint
from reliefledger.functions.parsing import parse_amount, parse_integer, parse_timestamp
from reliefledger.functions.text import is_blank, normalise_title


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(column_fn, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return dict(
            zip(
                values, (row[0] for row in df.select(column_fn(col("value"))).collect())
            )
        )

    return evaluate_expression


def test_parse_integer_accepts_only_signed_digits_in_bigint_range(evaluate):
    cases = {
        " 12 ": 12,
        "+7": 7,
        "-0": 0,
        "007": 7,
        "0" * 30 + "1": 1,
        str(-(2**63)): -(2**63),
    }
    cases |= dict.fromkeys(
        [
            None,
            "",
            "7.0",
            "1e3",
            "DR-12",
            "1 2",
            "12\n",
            "\t12",
            "١٢",
            str(2**63),
            "--3",
        ]
    )
    assert evaluate(parse_integer, cases) == cases


def test_timestamps_are_converted_to_utc(evaluate):
    cases = {
        "2020-03-13": datetime(2020, 3, 13),
        " 2020-02-29 ": datetime(2020, 2, 29),
        "2020-03-08 02:30:00": datetime(2020, 3, 8, 2, 30),
        "2020-03-08T02:30:00.1234567Z": datetime(2020, 3, 8, 2, 30, 0, 123456),
        "2020-03-13T23:30:00-05:00": datetime(2020, 3, 14, 4, 30),
        "2020-03-08T08:00:00.5+0530": datetime(2020, 3, 8, 2, 30, 0, 500000),
        "1500-01-01T01:00:00+01": datetime(1500, 1, 1),
        "9999-12-31T23:59:59Z": datetime(9999, 12, 31, 23, 59, 59),
    }
    assert evaluate(parse_timestamp, cases) == cases


def test_unparseable_timestamps_are_null(evaluate):
    out_of_range = [
        "2021-02-29",
        "2020-13-01",
        "0000-01-01",
        "2020-01-01T24:00:00",
        "2020-01-01T00:00:00+25:00",
    ]
    malformed = [
        None,
        "",
        "NaT",
        "now",
        "2020",
        "2020-1-1",
        "2020-01-01T00:00",
        "2020-01-01Z",
        "2020-01-01\n",
    ]
    assert set(evaluate(parse_timestamp, [*out_of_range, *malformed]).values()) == {
        None
    }


def test_amounts_round_half_up_to_cents(evaluate):
    cases = {
        "1e3": "1000",
        " 12 ": "12",
        ".5": "0.5",
        "5.": "5",
        "+40.5": "40.5",
        "2.675": "2.68",
        "-0.005": "-0.01",
        "0.00499999999999999999999999999999999999999999": "0",
        "9999.995": "10000",
        "9999999999999999.994": "9999999999999999.99",
        "0e50": "0",
        "1e-999999999": "0",
        "0" * 60 + "1.5": "1.5",
    }
    assert evaluate(parse_amount, cases) == {
        text: Decimal(amount) for text, amount in cases.items()
    }


def test_parse_amount_returns_zero_if_unparseable_and_null_on_overflow(evaluate):
    unparseable = [
        None,
        "",
        "1,000",
        "$5",
        "5d",
        "NaN",
        "Infinity",
        "0x10",
        "1e",
        ".",
        "(250.00)",
        "5\n",
    ]
    assert set(evaluate(parse_amount, unparseable).values()) == {0}
    overflowing = [
        "1e16",
        "-1e16",
        "9999999999999999.995",
        "1e400",
        "1e99999999999",
        "9" * 60,
    ]
    assert set(evaluate(parse_amount, overflowing).values()) == {None}


def test_random_amounts_match_decimal_arithmetic(evaluate):
    rng = random.Random(1)
    inputs = [
        f"{rng.choice('+- ')}{rng.randrange(10 ** rng.randrange(1, 19))}.{rng.randrange(1000)}e{rng.randrange(-20, 5)}"
        for _ in range(2000)
    ]
    with localcontext(prec=60):
        rounded = {
            text: Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
            for text in inputs
        }
    expected = {
        text: amount if abs(amount) < 10**16 else None
        for text, amount in rounded.items()
    }
    assert evaluate(parse_amount, inputs) == expected


def test_only_exact_sentinels_are_blank(evaluate):
    cases = dict.fromkeys([None, "", "NaT", "nan", "None"], True) | dict.fromkeys(
        ["NaN", "none", "null", " "], False
    )
    assert evaluate(is_blank, cases) == cases


def test_normalise_title_changes_only_ascii_case_and_whitespace(evaluate):
    cases = {" Road\t\r\n  REPAIR ": "road repair", "É A": "É a", "\n": "", None: None}
    assert evaluate(normalise_title, cases) == cases


def test_amount_at_threshold_is_categorised_large_but_not_flagged(evaluate):
    amounts = [
        None,
        *map(Decimal, ["-1", "9999.99", "10000", "99999.99", "100000", "100000.01"]),
    ]
    categories = evaluate(money.amount_category, amounts, "decimal(18,2)")
    flags = evaluate(money.is_large_project, amounts, "decimal(18,2)")
    assert list(categories.values()) == [
        None,
        "Small",
        "Small",
        "Medium",
        "Medium",
        "Large",
        "Large",
    ]
    assert list(flags.values()) == [None, False, False, False, False, False, True]


@pytest.mark.parametrize(
    ("amounts", "mean"),
    [
        (["100"] + ["0"] * 20_000, Decimal("0")),
        (["0.01", "0", None], Decimal("0.01")),
        (["-0.01", "0"], Decimal("-0.01")),
        (["9999999999999999.99"] * 3, Decimal("9999999999999999.99")),
        ([None], None),
    ],
)
def test_mean_avoids_double_rounding(spark, amounts, mean):
    df = spark.createDataFrame(
        [(amount and Decimal(amount),) for amount in amounts], "amount decimal(18,2)"
    )
    assert df.agg(money.mean_to_cents("amount")).first()[0] == mean


def test_seconds_between_ignores_dst_and_truncates_towards_zero(evaluate):
    start = datetime(2020, 3, 8, 1)
    cases = {
        start + timedelta(seconds=seconds): int(seconds)
        for seconds in (7200.9, -0.9, -61.5, 4e9)
    }
    assert (
        evaluate(
            lambda end: dates.seconds_between(dates.time_literal(start), end),
            cases,
            "timestamp_ntz",
        )
        == cases
    )


def test_timezone_aware_run_time_is_converted_to_utc(spark):
    run_time = datetime(2024, 1, 1, 2, tzinfo=timezone(timedelta(hours=5)))
    assert spark.range(1).select(dates.time_literal(run_time)).first()[0] == datetime(
        2023, 12, 31, 21
    )


def test_add_years_handles_leap_day(evaluate):
    cases = {date(2024, 2, 29): date(2026, 2, 28), date(2022, 2, 28): date(2024, 2, 28)}
    assert evaluate(lambda day: dates.add_years(day, 2), cases, "date") == cases


def test_fingerprints_include_nulls_and_ignore_column_order(spark):
    df = spark.sql("SELECT 1 AS a, CAST(NULL AS STRING) AS b, 'x' AS c")
    digests = df.select(
        row_fingerprint(["a", "b", "c"]), row_fingerprint(["c", "a", "b"])
    ).first()
    assert set(digests) == {"5ca766cd3e46771a0f3adef935cf7aaa"}
