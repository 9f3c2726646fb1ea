"""Tests for the quality rules (against reference SQL) and classifier (on held-out labels). Junk texts are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from reliefledger.llm.logistic import Calibration, sigmoid
from reliefledger.llm.quality import (
    score_quality,
    drop_low_quality,
    train_quality_model,
)
from reliefledger.llm.queries import quality_verdicts
from reliefledger.llm.sql_checks import QUALITY_RULES_SQL
from reliefledger.llm.tables import read_corpus_table
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    make_document,
    make_df,
    collect_sorted,
    junk,
    prose,
    run_sql,
    make_df_from_texts,
    make_documents_with_invalid_ids,
    with_conflicting_columns,
    write_tables,
)


def assert_rules_match_sql(spark, input_dir):
    rows = quality_verdicts(spark, input_dir).collect()
    assert_same_rows([row[:7] for row in rows], run_sql(input_dir, QUALITY_RULES_SQL))
    assert not any(row.base_failed and row.kept for row in rows)


def test_rules_match_sql(spark, corpus_dir):
    assert_rules_match_sql(spark, corpus_dir)


def test_rules_match_sql_when_windows_overlap_and_repeat_across_texts(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n"], [8, 5, 1], k=rng.randrange(45)))
        for _ in range(1500)
    ]
    assert_rules_match_sql(
        spark,
        write_tables(
            tmp_path, {"documents": [make_document(*pair) for pair in enumerate(texts)]}
        ),
    )


def test_rule_thresholds_without_model(spark):
    def make_text(passage_length, filler_length):
        passage = [f"r{i}" for i in range(passage_length)]
        return " ".join([*passage, *(f"w{i}" for i in range(filler_length)), *passage])

    rows = collect_sorted(
        score_quality(
            make_df_from_texts(
                spark,
                [
                    make_text(0, 19),
                    make_text(0, 20),
                    make_text(15, 70),
                    make_text(15, 69),
                ],
            ),
            None,
        )
    )
    assert [(row.n_repeat_words, row.kept) for row in rows] == [
        (0, False),
        (0, True),
        (30, True),
        (30, False),
    ]


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_root):
    docs_df, labels_df = (
        read_corpus_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = train_quality_model(docs_df, labels_df.filter("doc_id % 3 > 0"))
    scored_df = score_quality(
        docs_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id"), model
    ).filter("NOT base_failed")
    keep_rates = dict(
        scored_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.995 and keep_rates[0] <= 0.02
    assert (
        scored_df.selectExpr("avg(pow(quality_probability - quality, 2))").first()[0]
        < 0.005
    )


def test_calibration_recovers_true_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 4, 20_000)
    calibration = Calibration.fit(
        margins, rng.random(20_000) < sigmoid(0.5 * margins - 1), np.ones(20_000)
    )
    assert (calibration.slope, calibration.offset) == pytest.approx((0.5, -1), abs=0.05)


@pytest.mark.parametrize("qualities", [[], [1, 1], [None, 7]])
def test_training_returns_none_with_fewer_than_two_classes(spark, qualities):
    labels_df = make_df(
        spark,
        [
            {"doc_id": doc_id, "quality": quality}
            for doc_id, quality in enumerate(qualities)
        ],
        "labels",
    )
    assert (
        train_quality_model(make_df_from_texts(spark, map(prose, range(3))), labels_df)
        is None
    )


def test_filter_avoids_shuffle_and_preserves_duplicate_rows_null_ids_and_extra_columns(
    spark,
):
    rows = [
        *make_documents_with_invalid_ids(),
        *(make_document(10 + i, junk(i)) for i in range(5)),
    ]
    docs_df = with_conflicting_columns(make_df(spark, rows))
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id in (0, 1, 2))}
        for doc_id in (0, 1, 2, 2, 10, 11, None)
    ]
    filtered_df = drop_low_quality(
        docs_df,
        train_quality_model(
            docs_df, make_df(spark, labels, "labels").withColumn("text", lit("extra"))
        ),
    )
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert_same_rows(
        filtered_df.collect(), docs_df.filter("text NOT LIKE '%$%'").collect()
    )
