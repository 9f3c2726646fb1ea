"""Tests for the helpers shared by the corpus operators."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from reliefledger.llm.batches import (
    CHUNK_BYTES,
    TokenizedBatch,
    with_batch_columns,
    iter_char_ngrams,
    iter_chunks,
)
from reliefledger.llm.rows import sample_training_texts
from tests.comparing import get_physical_plan
from tests.llm.corpus import (
    make_document,
    make_df,
    make_edge_case_texts,
    prose,
    make_df_from_texts,
    with_conflicting_columns,
)

short_text_lists = st.lists(
    st.text("ab é😀\t\n\x0b\x1c ", max_size=12), min_size=1, max_size=6
)


@settings(deadline=None, database=None)
@given(short_text_lists)
def test_tokenizer_splits_on_ascii_whitespace_only(texts):
    batch = TokenizedBatch.of(pa.array(["skipped", *texts])[1:])
    actual = [
        batch.distinct.take(batch.ids[start:end]).to_pylist()
        for start, end in zip(batch.bounds, batch.bounds[1:])
    ]
    assert actual == [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]


@settings(deadline=None, database=None)
@given(short_text_lists, st.integers(1, 5))
def test_char_ngrams_do_not_cross_text_boundaries(texts, n):
    actual = [
        "".join(map(chr, ngram))
        for ngrams, _ in iter_char_ngrams(pa.array(texts), n)
        for ngram in ngrams
    ]
    assert actual == [
        text[: end + 1][-n:].rjust(n) for text in texts for end in range(len(text))
    ]


def test_chunks_keep_texts_intact_and_only_single_texts_exceed_size_limit():
    texts = [*make_edge_case_texts(), *["y" * 1000] * 3000]
    chunks = [chunk.to_pylist() for chunk in iter_chunks(pa.array(texts))]
    assert sum(chunks, []) == [text or "" for text in texts]
    assert all(
        len(chunk) == 1 or len("".join(chunk).encode()) <= CHUNK_BYTES
        for chunk in chunks
    )


def test_filter_on_batch_column_evaluates_udf_once(spark):
    docs_df = with_conflicting_columns(make_df_from_texts(spark, ["a b", None]))
    result_df = with_batch_columns(
        docs_df,
        "text",
        lambda texts: {"size": TokenizedBatch.of(texts).counts},
        "size long",
    ).filter("size > 0")
    assert get_physical_plan(result_df).count("ArrowEvalPython") == 1
    assert result_df.columns == [
        *(name for name in docs_df.columns if name != "SIZE"),
        "size",
    ]
    assert [row["size"] for row in result_df.collect()] == [2]


def test_training_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    rows = [make_document(index, prose(index, 30), "common") for index in range(1500)]
    rows += [make_document(-1, "much copied", "common")] * 700 + [
        make_document(-2, prose("rare", 9000), "rare")
    ]
    docs_df = make_df(
        spark,
        [
            *rows,
            make_document(-3, None, "textless"),
            make_document(-4, "unlabelled", None),
        ],
    )
    sample_df = sample_training_texts(docs_df, "text", "lang", 40_000, 1000)
    totals_by_label = {
        row.label: row
        for row in sample_df.groupBy("label")
        .agg(F.sum(length("text")), F.sum("weight"))
        .collect()
    }
    assert set(totals_by_label) == {"common", "rare"}
    assert 10_000 < totals_by_label["common"][1] < 20_000
    assert round(totals_by_label["common"][2]) == 2200
    assert set(
        sample_training_texts(
            docs_df.repartition(5), "text", "lang", 40_000, 1000
        ).collect()
    ) == set(sample_df.collect())
    assert (
        sample_training_texts(docs_df, "text", "doc_id", 40_000, 1000).count() == 1000
    )
