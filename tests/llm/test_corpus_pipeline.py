"""End-to-end tests for the corpus pipeline. All texts and PII in these tests are synthetic."""

from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from reliefledger.storage.scratch import materialize
from tests.llm.corpus import (
    make_document,
    make_df,
    junk,
    make_edge_case_documents,
    prose,
    make_documents_with_invalid_ids,
    with_conflicting_columns,
    write_tables,
)


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean_docs = [
        make_document(i, prose(i, 100), source="abc"[i % 3]) for i in range(60)
    ]
    long_text = prose("long", 2000)
    pii_text = f"{prose('private')} mail ann@example.org"
    injected_texts = {
        60: long_text,
        61: f"{long_text} more",
        62: clean_docs[0]["text"],
        63: pii_text,
        64: "too short",
        65: None,
    }
    injected_texts |= {70 + i: junk(i) for i in range(10)}
    documents = [
        *clean_docs,
        *(
            make_document(doc_id, text, source="a")
            for doc_id, text in injected_texts.items()
        ),
    ]
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id < 70)}
        for doc_id in [*range(20), *range(70, 75)]
    ]
    input_dir = write_tables(tmp_path, {"documents": documents, "labels": labels})

    docs_df = make_df(spark, documents)
    rows_by_stage = {}
    for name, stage in STAGES:
        docs_df = materialize(stage(spark, docs_df, input_dir), name)
        rows_by_stage[name] = docs_df.collect()
    id_counts = {
        name: Counter(row.doc_id for row in rows)
        for name, rows in rows_by_stage.items()
    }

    assert id_counts["quality"] == Counter(range(64))
    assert id_counts["near_dedup"] == id_counts["pii"] == Counter([*range(61), 63])
    (redacted,) = set(rows_by_stage["pii"]) - set(rows_by_stage["near_dedup"])
    assert redacted.text == pii_text.replace(
        "ann@example.org", "[EMAIL]"
    ) and redacted.n_chars == len(redacted.text)

    word_counts = Counter()
    for row in rows_by_stage["mixing"]:
        word_counts[row.source] += len(row.text.split())
    target_words = 1.5 * sum(len(row.text.split()) for row in rows_by_stage["pii"])
    assert (
        set(rows_by_stage["mixing"]) <= set(rows_by_stage["pii"])
        and max(id_counts["mixing"].values()) == 2
    )
    assert (word_counts["b"], word_counts["c"]) == pytest.approx(
        (target_words / 6, target_words / 3), abs=50
    )

    assert (
        Counter(row.doc_id for row in rows_by_stage["packing"] if row.start == 0)
        == id_counts["mixing"]
    )
    assert sorted(run(spark, input_dir).collect()) == sorted(rows_by_stage["packing"])


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_handles_edge_case_rows_and_preserves_schema(
    spark, odd_corpus, name, stage
):
    docs_df = materialize(
        with_conflicting_columns(
            make_df(
                spark, make_edge_case_documents() + make_documents_with_invalid_ids()
            )
        ),
        "odd",
    )
    result_df = stage(spark, docs_df, odd_corpus)
    assert materialize(result_df, name).count() > 0
    assert name == "packing" or result_df.dtypes == docs_df.dtypes


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert run(spark, empty_corpus).isEmpty()
