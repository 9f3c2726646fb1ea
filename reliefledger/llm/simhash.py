"""Near-duplicate detection using SimHash and multi-index hashing (Norouzi et al., 2012).

Each fingerprint is split into segments. Two fingerprints within the maximum Hamming distance are within a much
smaller distance in at least one segment, so probing a small Hamming ball around each segment finds every match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from reliefledger.llm.batches import with_batch_columns, lengths_to_offsets
from reliefledger.llm.rows import MIN_SPLIT_ROWS
from reliefledger.operators.components import find_component_roots
from reliefledger.operators.ranking import first_per_key
from reliefledger.operators.skew import HotKeys, broadcast_if_small, salted_lookup_join
from reliefledger.storage.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Approximate limit on both the index entries and the probes compared in one tile.
TILE_ROWS = 2**15
# Shingle hashes and candidate pairs are processed in blocks of this size to bound memory use.
_BLOCK_SIZE = 2**18


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of a UTF-8 text as a signed 64-bit integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is 1 if it is set in more than half
    of the XXH64 hashes of the space-joined shingles, including duplicates. A text with fewer than ``shingle_words``
    words forms a single shingle, and a text with no words hashes to 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _BLOCK_SIZE):
        bit_counts += (
            np.unpackbits(hashes[start : start + _BLOCK_SIZE].view(np.uint8))
            .reshape(-1, 64)
            .sum(0, np.int32)
        )
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Return (doc_id, text_hash, fingerprint, group, component_id) for every input row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Within each connected
    component, ``group`` is the minimum fingerprint and ``component_id`` is the minimum id, which is null only if
    all ids are null. Texts with no words have fingerprint 0 and are matched like any other. ``text_hash``
    distinguishes rows that share an id. Long texts are not truncated. Duplicate rows are preserved, other columns
    are ignored, and empty input produces empty output.
    """

    def fingerprint_batch(texts: pa.Array) -> dict[str, list[int]]:
        return {
            "fingerprint": [
                compute_simhash(utf8, shingle_words)
                for utf8 in texts.cast(pa.large_binary()).to_pylist()
            ]
        }

    texts = (
        docs.select(doc_id, text)
        .toDF("doc_id", "text")
        .withColumn("text_hash", xxhash64("text"))
    )
    fingerprints = materialize(
        with_batch_columns(texts, "text", fingerprint_batch, "fingerprint long").drop(
            "text"
        ),
        "fingerprints",
    )
    unique_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")),
        "classes",
    )

    edges = find_hamming_edges(unique_fingerprints, max_distance)
    roots = find_component_roots(edges, "left", "right", MIN_SPLIT_ROWS).toDF(
        "fingerprint", "root"
    )
    fingerprint_groups = unique_fingerprints.join(
        roots, "fingerprint", "left"
    ).withColumn("group", coalesce("root", "fingerprint"))
    fingerprint_groups = materialize(fingerprint_groups.drop("root"), "rooted")
    components = fingerprint_groups.groupBy("group").agg(
        F.min("least_id").alias("component_id")
    )
    component_lookup = _skew_aware_lookup(
        fingerprint_groups.drop("least_id"), components, "group"
    )
    return _skew_aware_lookup(fingerprints, component_lookup, "fingerprint")


def drop_near_duplicates(
    docs: DataFrame, *, text: str = "text", doc_id: str = "doc_id", **kwargs: int
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per group from ``find_near_duplicate_groups``, preserving its columns.

    The row with the minimum id is kept, with nulls last. Ties are broken by a hash of the text.
    """
    groups = find_near_duplicate_groups(docs, text=text, doc_id=doc_id, **kwargs)
    min_id_df = groups.filter(col("doc_id").eqNullSafe(col("component_id")))
    canonical_keys = min_id_df.groupBy("group").agg(
        F.min(_document_key("doc_id", col("text_hash"))).alias("identity")
    )
    keyed_df = docs.select(
        struct("*").alias("row"),
        _document_key(doc_id, xxhash64(text)).alias("identity"),
    )
    # The deduplication and the join use the same key, so the texts are shuffled only once.
    deduplicated_df = first_per_key(keyed_df, ["identity"], ["identity"])
    return deduplicated_df.join(
        materialize(canonical_keys, "keepers"), "identity"
    ).select("row.*")


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segments: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges (left, right) spanning the connected components of distinct fingerprints within ``max_distance``.

    Buckets are hashed into cells, and a skewed cell is split into tiles that each pair a subset of its index entries
    with a subset of its probes. Each tile emits a spanning forest of its verified matches rather than all pairs.
    ``segments`` and ``tile_rows`` affect only performance; by default a segment has about as many possible values
    as there are fingerprints.
    """
    num_fingerprints = fingerprints.count()
    probes = segment_probes(
        segments or _segment_count(num_fingerprints, max_distance), max_distance
    )
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    expected_rows = num_fingerprints * sum(
        1 if flip_mask == 0 else 0.5 for _, _, flip_mask in probes
    )
    tile_rows = min(
        tile_rows, max(MIN_SPLIT_ROWS, math.ceil(expected_rows / num_partitions / 2))
    )

    probe_array = arrays_zip(
        *(lit(np.array(values, np.uint64).view(np.int64)) for values in zip(*probes))
    )
    segment_value = col("fingerprint").bitwiseAND(col("mask"))
    cell = pmod(
        xxhash64("segment", "bucket"),
        lit(max(1, math.ceil(2 * expected_rows / tile_rows))),
    )
    probes_df = (
        fingerprints.select(
            "fingerprint", inline(probe_array).alias("segment", "mask", "flips")
        )
        .withColumn("bucket", segment_value.bitwiseXOR(col("flips")))
        # Matching is symmetric, so only probe from the smaller segment value to the larger.
        .filter(col("bucket") >= segment_value)
        .select(
            "fingerprint",
            "bucket",
            (col("flips") == 0).alias("is_entry"),
            cell.alias("cell"),
        )
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        values, buckets, is_entry = (
            tile[name].to_numpy() for name in ("fingerprint", "bucket", "is_entry")
        )
        unique_values, nodes = np.unique(values, return_inverse=True)
        roots = np.arange(len(unique_values))
        for probe_indices, entry_indices in _bucket_matches(buckets, is_entry):
            is_match = (
                np.bitwise_count(
                    (values[probe_indices] ^ values[entry_indices]).view(np.uint64)
                )
                <= max_distance
            )
            roots = _union_components(
                roots, nodes[probe_indices[is_match]], nodes[entry_indices[is_match]]
            )
        is_non_root = roots != np.arange(len(unique_values))
        return pa.table(
            {
                "left": unique_values[is_non_root],
                "right": unique_values[roots[is_non_root]],
            }
        )

    tiles = _with_tiles(probes_df, tile_rows).groupBy(
        "cell", "entry_part", "probe_part"
    )
    return tiles.applyInArrow(find_tile_edges, "left long, right long")


def segment_probes(segments: int, max_distance: int) -> list[tuple[int, int, int]]:
    """Return (segment, segment mask, flip mask) for every probe of a fingerprint.

    The sum of (radius + 1) over all segments is ``max_distance`` + 1. By the pigeonhole principle, a pair outside
    every segment's Hamming ball must exceed ``max_distance``.
    """
    probes = []
    for segment in range(segments):
        bits = [1 << position for position in range(segment, 64, segments)]
        radius = (max_distance - segment) // segments
        probes += [
            (segment, sum(bits), sum(flips))
            for num_flips in range(radius + 1)
            for flips in combinations(bits, num_flips)
        ]
    return probes


def _segment_count(num_fingerprints: int, max_distance: int) -> int:
    return min(
        max_distance + 1, max(2, round(64 / math.log2(max(num_fingerprints, 2**21))))
    )


def _with_tiles(df: DataFrame, tile_rows: int) -> DataFrame:
    """Assign rows to tiles. In skewed cells, entries and probes are salted and replicated as separate rows."""
    split_counts = df.groupBy("cell").agg(
        ceil(count_if("is_entry") / tile_rows).alias("entry_parts"),
        ceil(count("*") / tile_rows).alias("probe_parts"),
    )
    skewed_cells = materialize(split_counts.filter("probe_parts > 1"), "crowded-cells")
    num_skewed_cells = skewed_cells.count()
    if not num_skewed_cells:
        return df.withColumns({"entry_part": lit(0), "probe_part": lit(0)})

    def make_tile(entry_part: Column, probe_part: Column, is_entry: Column) -> Column:
        return struct(
            entry_part.alias("entry_part"),
            probe_part.alias("probe_part"),
            is_entry.alias("is_entry"),
        )

    entry_parts = greatest("entry_parts", lit(1))
    probe_parts = col("probe_parts")
    entry_salt, probe_salt = (
        pmod(xxhash64("fingerprint"), parts) for parts in (entry_parts, probe_parts)
    )
    probe_tiles = transform(
        sequence(lit(0), entry_parts - 1),
        lambda part: make_tile(part, probe_salt, lit(False)),
    )
    entry_tiles = transform(
        sequence(lit(0), probe_parts - 1),
        lambda part: make_tile(entry_salt, part, lit(True)),
    )
    tiles = (
        when(probe_parts.isNull(), array(make_tile(lit(0), lit(0), col("is_entry"))))
        .when(col("is_entry"), concat(entry_tiles, probe_tiles))
        .otherwise(probe_tiles)
    )
    joined_df = df.join(
        broadcast_if_small(skewed_cells, num_skewed_cells), "cell", "left"
    )
    return joined_df.select("fingerprint", "bucket", "cell", inline(tiles))


def _bucket_matches(
    buckets: np.ndarray, is_entry: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of (probe, entry) row indices, pairing each row with every entry in the bucket it probes."""
    entry_indices = np.flatnonzero(is_entry)
    entry_indices = entry_indices[np.argsort(buckets[entry_indices])]
    starts, ends = (
        np.searchsorted(buckets[entry_indices], buckets, side)
        for side in ("left", "right")
    )
    match_counts = ends - starts
    offsets = lengths_to_offsets(match_counts)
    for block in np.split(
        np.arange(len(buckets)),
        np.flatnonzero(np.diff(offsets[:-1] // _BLOCK_SIZE)) + 1,
    ):
        probe_indices = np.repeat(block, match_counts[block])
        yield probe_indices, entry_indices[
            starts[probe_indices]
            + offsets[block[0]]
            + np.arange(len(probe_indices))
            - offsets[probe_indices]
        ]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run union-find over the edges and return each node's root, the minimum node in its component."""
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _skew_aware_lookup(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    return salted_lookup_join(
        df, lookup_df, [join_key], hot=HotKeys.find(df, [join_key], MIN_SPLIT_ROWS)
    )


def _document_key(doc_id: str, text_hash: Column) -> Column:
    return concat_ws("/", text_hash.cast("string"), col(doc_id).cast("string"))
