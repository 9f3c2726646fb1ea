"""Tests for language identification, using a reference Kneser-Ney implementation and held-out texts."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit

from reliefledger.llm.language import (
    identify_languages,
    compute_surprisals,
    train_identifier,
)
from reliefledger.llm.queries import language_predictions
from tests.llm.corpus import (
    make_document,
    make_df,
    collect_sorted,
    prose,
    read_rows,
    make_df_from_texts,
    make_documents_with_invalid_ids,
    with_conflicting_columns,
    write_tables,
)

LABELLED_DOCUMENTS = [
    make_document(i, prose(i, 40, lang), lang)
    for i, lang in enumerate(["north", "south"] * 300)
]


@pytest.fixture(scope="module")
def identifier(spark):
    return train_identifier(make_df(spark, LABELLED_DOCUMENTS))


def extract_ngrams(text, order=4):
    return [
        text[max(0, end + 1 - order) : end + 1].rjust(order) for end in range(len(text))
    ]


def reference_kneser_ney_probability(counts, ngram):
    """Recursively compute the interpolated Kneser-Ney probability of an n-gram from n-gram counts."""
    if not ngram:
        return 1 / 0x110000
    lower_order_prob = reference_kneser_ney_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    singletons, doubletons = (
        sum(count == frequency for count in counts.values()) for frequency in (1, 2)
    )
    discount = (singletons + 1) / (singletons + 2 * doubletons + 2)
    smoothed_count = (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    )
    return (
        smoothed_count / sum(successor_counts) if successor_counts else lower_order_prob
    )


def test_surprisal_matches_reference_kneser_ney(identifier):
    counts = Counter(
        ngram
        for row in LABELLED_DOCUMENTS
        if row["lang"] == "south"
        for ngram in extract_ngrams(row["text"])
    )
    texts = ["bélo quiña, zu", "", "k", "unseen 漢字"]
    expected = [
        sum(
            -math.log2(reference_kneser_ney_probability(counts, ngram))
            for ngram in extract_ngrams(text)
        )
        for text in texts
    ]
    assert identifier.bits(pa.array(texts))[
        :, identifier.languages.index("south")
    ] == pytest.approx(expected)


@pytest.mark.parametrize("context", [" ka", "zzk", "zzz"])
def test_conditional_probabilities_sum_to_one(identifier, context):
    ngrams = np.array(
        [[*map(ord, context), code_point] for code_point in range(300)], np.uint32
    )
    probabilities = np.exp2(-next(compute_surprisals(identifier.models, ngrams)))
    assert probabilities.sum() + probabilities[-1] * (0x110000 - 300) == pytest.approx(
        1
    )


def test_predicts_trained_language_or_und_for_every_document(spark, corpus_dir):
    documents = {row["doc_id"]: row for row in read_rows(corpus_dir)}
    rows = language_predictions(spark, corpus_dir).collect()
    trained_languages = {
        documents[row.doc_id]["lang"] for row in rows if not row.held_out
    } - {None}
    assert sorted(row.doc_id for row in rows) == sorted(documents)
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert row.lang_pred in (
            trained_languages
            if any(map(str.isalpha, documents[row.doc_id]["text"] or ""))
            else {"und"}
        )
        assert 0 <= row.score <= 1


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, data_dir, tmp_path
):
    documents = sorted(read_rows(data_dir), key=lambda row: row["doc_id"])
    rows = collect_sorted(language_predictions(spark, data_dir))
    assert (
        np.mean(
            [
                row.lang_pred == doc["lang"]
                for row, doc in zip(rows, documents)
                if row.held_out
            ]
        )
        >= 0.98
    )

    relabelled_docs = [
        doc | {"source": "x"} | ({"lang": "xx"} if row.held_out else {})
        for row, doc in zip(rows, documents)
    ]
    assert (
        collect_sorted(
            language_predictions(
                spark, write_tables(tmp_path, {"documents": relabelled_docs})
            )
        )
        == rows
    )


def test_rejects_unseen_language_with_low_false_rejection_rate(spark, identifier):
    rows = [
        make_document(0, prose(f"new {n}", 40, lang), lang)
        for n in range(200)
        for lang in ("north", "south", "east")
    ]
    predictions_df = identify_languages(make_df(spark, rows), identifier)
    rejection_rates = dict(
        predictions_df.groupBy("lang").agg(avg(col("rejected").cast("int"))).collect()
    )
    assert (
        rejection_rates["east"] == 1
        and max(rejection_rates["north"], rejection_rates["south"]) <= 0.08
    )


def test_single_word_scores_are_calibrated(spark, data_dir):
    documents = read_rows(data_dir)
    model = train_identifier(make_df(spark, documents[:700]))
    word_docs = [
        make_document(0, word, row["lang"])
        for row in documents[700:]
        for word in row["text"].split()[:10]
    ]
    predictions_df = identify_languages(make_df(spark, word_docs), model).filter(
        "lang_pred != 'und'"
    )
    mean_score, accuracy = predictions_df.selectExpr(
        "avg(score)", "avg(INT(lang_pred = lang))"
    ).first()
    assert accuracy < 0.99 and mean_score == pytest.approx(accuracy, abs=0.06)


def test_prediction_uses_full_text(spark, identifier):
    text = f"{prose(0, 160_000, 'north')} {prose(0, 400_000, 'south')}"
    assert (
        identify_languages(make_df_from_texts(spark, [text]), identifier)
        .select("lang_pred")
        .first()
        .lang_pred
        == "south"
    )


def test_handles_duplicate_rows_extra_columns_and_missing_labels(spark):
    docs_df = with_conflicting_columns(
        make_df(spark, make_documents_with_invalid_ids())
    )
    predictions_df = identify_languages(docs_df, train_identifier(docs_df))
    assert Counter((row.lang_pred, row.score) for row in predictions_df.collect()) == {
        ("north", 1): 12,
        ("und", 0): 1,
    }
    untrained_predictions_df = identify_languages(
        docs_df, train_identifier(docs_df.withColumn("lang", lit(None)))
    )
    assert {
        (row.lang_pred, row.rejected) for row in untrained_predictions_df.collect()
    } == {("und", True)}
