"""Tests for unigram token counts, checked against brute-force segmentation and SentencePiece."""

import struct

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from reliefledger.llm.encoding import resolve_tokenizer_path
from reliefledger.llm.queries import COUNTING_VOCABULARY, unigram_token_counts
from reliefledger.llm.token_counts import (
    SHALLOW_LEVELS,
    UNKNOWN_PENALTY,
    ForwardTrie,
    LevelTrie,
    count_tokens,
    read_piece_scores,
)
from tests.llm.corpus import (
    make_df,
    collect_sorted,
    read_rows,
    make_df_from_texts,
    make_documents_with_invalid_ids,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def scores():
    return read_piece_scores(resolve_tokenizer_path(COUNTING_VOCABULARY), ranked=True)


def enumerate_segmentations(word, scores):
    """Yield (score, token count) for every possible segmentation of a word."""
    if not word:
        yield 0.0, 0
    for end in range(1, len(word) + 1):
        piece = word[:end]
        if piece in scores or end == 1:
            score = scores.get(piece, min(scores.values()) - UNKNOWN_PENALTY)
            count = 1 if piece in scores else len(piece.encode())
            yield from (
                (score + suffix_score, count + suffix_count)
                for suffix_score, suffix_count in enumerate_segmentations(
                    word[end:], scores
                )
            )


def make_unigram_model(scores):
    """Serialize the scored pieces as a SentencePiece unigram protobuf with byte fallback and no normalisation."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    special_pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    normal_pieces = [encode_piece(text, score, 1) for text, score in scores.items()]
    return b"".join(
        [
            *special_pieces,
            *normal_pieces,
            encode_field(2, b"\x18\x01\x98\x02\x01"),
            encode_field(3, encode_field(1, b"identity")),
        ]
    )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4),
        st.integers(-6, -1).map(float),
        min_size=1,
        max_size=12,
    ),
    st.lists(st.text("abé漢", min_size=1, max_size=8), max_size=10),
    st.sampled_from([3, 1000]),
)
def test_forward_trie_finds_optimal_segmentation(piece_scores, words, max_nodes):
    trie = ForwardTrie(piece_scores, max_nodes)
    for word in words:
        assert trie.insert(word) == max(
            enumerate_segmentations(word, piece_scores),
            key=lambda candidate: (candidate[0], -candidate[1]),
        )
        assert len(trie) <= max_nodes


def test_shared_prefix_is_scored_once():
    trie = ForwardTrie({"a": -1.0})
    for word in ("walking", "walked", "walk", "walking"):
        trie.insert(word)
    assert len(trie) == len("walking") + len("ed")


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4),
        st.integers(-6, -1).map(float),
        min_size=1,
        max_size=12,
    ),
    st.lists(st.text("abé漢😀\0", max_size=8), max_size=10),
)
def test_level_trie_finds_optimal_segmentation(piece_scores, words):
    expected = [
        max(
            enumerate_segmentations(word, piece_scores),
            key=lambda candidate: (candidate[0], -candidate[1]),
        )
        for word in words
    ]
    assert (
        list(zip(*LevelTrie(piece_scores).insert_all(pa.array(words, pa.string()))))
        == expected
    )


def test_trie_level_has_one_node_per_distinct_prefix():
    levels = LevelTrie({"a": -1.0}).levels(
        pa.array(["walking", "walked", "walk", "walking"])
    )
    assert [len(level_scores) for level_scores, *_ in levels] == [1, 1, 1, 1, 2, 2, 1]


def test_counts_match_forward_trie_across_shallow_level_boundary(spark, scores):
    words = [
        ("wé漢alking" * SHALLOW_LEVELS)[:length]
        for length in range(SHALLOW_LEVELS - 3, SHALLOW_LEVELS + 3)
    ]
    expected = [ForwardTrie(scores).insert(f"▁{word}") for word in words]
    rows = collect_sorted(count_tokens(make_df_from_texts(spark, words), scores))
    assert [(row.log_prob, row.n_tokens) for row in rows] == expected


def test_counts_match_sentencepiece(spark, data_dir, scores, tmp_path):
    (tmp_path / "unigram.model").write_bytes(make_unigram_model(scores))
    processor = sentencepiece.SentencePieceProcessor(
        model_file=str(tmp_path / "unigram.model")
    )
    texts = [" ".join(row["text"].split()[:60]) for row in read_rows(data_dir)] + [
        "😀 𠀀 ﬁ it's"
    ]
    counts_df = count_tokens(
        make_df_from_texts(spark, texts),
        read_piece_scores(str(tmp_path / "unigram.model")),
    )
    expected = [sum(map(len, processor.encode(text.split()))) for text in texts]
    assert [row.n_tokens for row in collect_sorted(counts_df)] == expected


def test_counts_cover_full_text_of_every_document(spark, corpus_dir, scores):
    rows_by_id = {
        row.doc_id: row for row in unigram_token_counts(spark, corpus_dir).collect()
    }
    trie = ForwardTrie(scores, 2**30)
    for doc in read_rows(corpus_dir):
        word_stats = [
            trie.insert(f"▁{word.decode()}")
            for word in (doc["text"] or "").encode().split()
        ]
        expected = (
            len(word_stats),
            sum(count for _, count in word_stats),
            pytest.approx(sum(score for score, _ in word_stats)),
        )
        assert rows_by_id.pop(doc["doc_id"])[1:] == expected
    assert not rows_by_id


def test_preserves_duplicate_rows_null_ids_and_extra_columns(spark, scores):
    docs_df = make_df(spark, make_documents_with_invalid_ids())
    baseline_df = count_tokens(docs_df, scores)
    conflicting_df = count_tokens(
        with_conflicting_columns(docs_df), scores, max_trie_nodes=10
    )
    assert (
        conflicting_df.select(*baseline_df.columns).collect() == baseline_df.collect()
    )
    assert baseline_df.count() == docs_df.count()
