"""Tests for sequence packing, checked against direct tokenizer output and naive first-fit bin packing."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reliefledger.llm.encoding import TextEncoder, WordEncoder, resolve_tokenizer_path
from reliefledger.llm.packing import assemble_sequences, first_fit, pack_documents
from reliefledger.llm.queries import PACKING_VOCABULARY, packed_sequences
from tests.llm.corpus import (
    make_document,
    make_df,
    prose,
    read_rows,
    make_df_from_texts,
    make_documents_with_invalid_ids,
    with_conflicting_columns,
)

# Characters that normalisation composes, decomposes, reorders or drops.
EDGE_CASE_CHARS = "aeE's \n\x0b\x1c\x85  　̣́̈́क़ཱི각ÅİΣéÉµªß1.,<😀"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(PACKING_VOCABULARY))


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(resolve_tokenizer_path(PACKING_VOCABULARY), memory_bytes=2000)


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def as_bytes(token_ids):
    return np.array(token_ids, "<u4").tobytes()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=70))
def test_tournament_tree_matches_naive_first_fit(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + length <= 20)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(zip(*first_fit(lengths, 20))) == expected


@settings(deadline=None, database=None, max_examples=1000)
@given(
    st.lists(
        st.text(EDGE_CASE_CHARS, max_size=30) | st.text(max_size=30),
        min_size=1,
        max_size=4,
    )
)
def test_word_encoder_matches_full_text_tokenization(tokenizer, encoder, texts):
    assert encoder.encode(pa.array(texts)) == [
        as_bytes(encode_text(tokenizer, text)) for text in texts
    ]


def test_whitespace_preserving_tokenizer_requires_text_encoder():
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    assert TextEncoder(path).encode(pa.array(["a  b\n"])) == [
        as_bytes(encode_text(Tokenizer.from_file(path), "a  b\n"))
    ]
    with pytest.raises(ValueError, match="word by word"):
        WordEncoder(path)


def test_packs_every_token_exactly_once_without_gaps(spark, corpus_dir, tokenizer):
    doc_tokens = {
        row["doc_id"]: [*encode_text(tokenizer, row["text"]), 1]
        for row in read_rows(corpus_dir)
    }
    spans_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for row in packed_sequences(spark, corpus_dir).collect():
        token_ids = doc_tokens[row.doc_id]
        assert row.doc_tokens == len(token_ids)
        assert row.ids_crc32 == zlib.crc32(
            as_bytes(token_ids[row.start : row.start + row.length])
        )
        spans_by_doc[row.doc_id].append((row.start, row.length))
        spans_by_sequence[row.sequence_id].append((row.offset, row.length))

    def sum_contiguous_spans(spans):
        starts, lengths = zip(*sorted(spans))
        assert list(starts) == [0, *accumulate(lengths)][:-1]
        return sum(lengths)

    assert {key: sum_contiguous_spans(spans_by_doc[key]) for key in spans_by_doc} == {
        key: len(doc_tokens[key]) for key in doc_tokens
    }
    sequence_lengths = [
        sum_contiguous_spans(spans) for spans in spans_by_sequence.values()
    ]
    assert max(sequence_lengths, default=0) <= 2048
    assert len(sequence_lengths) <= 1.01 * sum(sequence_lengths) / 2048 + 1


def test_packs_groups_independently_regardless_of_input_partitioning(spark, encoder):
    docs_df = make_df_from_texts(spark, [prose(i, 1 + i % 30) for i in range(400)])
    options = {"end_id": 1, "capacity": 64, "group_documents": 100}
    rows, repartitioned_rows = (
        sorted(pack_documents(df, encoder, **options).collect())
        for df in (docs_df, docs_df.repartition(3))
    )
    assert rows == repartitioned_rows
    assert len({row.sequence_id >> 24 for row in rows}) == 4
    assert rows != sorted(pack_documents(docs_df, encoder, **options, seed=1).collect())


def test_duplicate_rows_and_long_text_do_not_skew_groups(spark, encoder):
    docs_df = make_df(
        spark, [make_document(1, "same")] * 2000 + [make_document(2, "long " * 16_000)]
    ).coalesce(1)
    rows = pack_documents(
        docs_df, encoder, end_id=1, capacity=8, group_documents=200
    ).collect()
    assert max(Counter(row.sequence_id >> 24 for row in rows).values()) < 0.15 * len(
        rows
    )


def test_duplicates_from_many_partitions_are_distributed_across_groups(spark, encoder):
    docs_df = spark.range(400, numPartitions=16).selectExpr(
        "CAST(NULL AS LONG) AS doc_id", "'same' AS text"
    )
    rows = pack_documents(
        docs_df, encoder, end_id=1, capacity=8, group_documents=4
    ).collect()
    assert len(rows) == 400
    assert len({row.sequence_id >> 24 for row in rows}) > 90


def test_assembles_padded_sequences_with_invalid_ids_and_extra_columns(
    spark, tokenizer, encoder
):
    rows = make_documents_with_invalid_ids()
    packed_df = pack_documents(
        with_conflicting_columns(make_df(spark, rows)), encoder, end_id=1, capacity=512
    )
    actual = Counter()
    for sequence in assemble_sequences(packed_df, pad_id=7, capacity=512).collect():
        *chunks, padding = np.split(
            np.frombuffer(sequence.token_ids, "<u4"), np.cumsum(sequence.lengths)
        )
        assert padding.tolist() == [7] * (512 - sum(sequence.lengths))
        actual.update(zip(sequence.doc_ids, map(tuple, chunks)))
    assert actual == Counter(
        (row["doc_id"], (*encode_text(tokenizer, row["text"]), 1)) for row in rows
    )
