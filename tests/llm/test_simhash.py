"""Tests for SimHash near-duplicate detection, checked against brute-force pairwise comparison."""

import random
import re
from functools import reduce
from itertools import combinations

import numpy as np
import pytest
import xxhash

from reliefledger.llm.queries import simhash_groups
from reliefledger.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    find_near_duplicate_groups,
    segment_probes,
)
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    make_document,
    make_df,
    prose,
    read_rows,
    make_documents_with_invalid_ids,
    with_conflicting_columns,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for left, right in edges:
        min_root, max_root = sorted((find_root(left), find_root(right)))
        parents[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def find_near_duplicate_pairs(fingerprints):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= 4
    ]


def flip_random_bits(rng, value, num_bits, positions=range(64)):
    return reduce(
        lambda acc, position: acc ^ 1 << position,
        rng.sample(positions, num_bits),
        value,
    )


def test_fingerprints_and_components_match_brute_force(spark, corpus_dir):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"]) for row in read_rows(corpus_dir)
    }
    component_ids = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(simhash_groups(spark, corpus_dir).collect(), expected)


@pytest.mark.parametrize(
    ("segments", "max_distance"), [(1, 0), (2, 4), (3, 4), (4, 3), (5, 4), (3, 7)]
)
def test_probes_cover_fingerprints_within_max_distance(segments, max_distance):
    rng = random.Random(0)
    probes = segment_probes(segments, max_distance)
    for _ in range(500):
        difference = flip_random_bits(rng, 0, max_distance)
        assert any(difference & mask == flips for _, mask, flips in probes)


@pytest.mark.parametrize(
    ("segments", "tile_rows"), [(2, 2**15), (3, 2**15), (3, 60), (5, 40)]
)
def test_preserves_connectivity_with_skewed_buckets_and_long_chains(
    spark, segments, tile_rows
):
    rng = random.Random(1)
    dense_cluster = [
        flip_random_bits(rng, 2**63 + 12345, rng.randint(1, 6), range(0, 64, 3))
        for _ in range(400)
    ]
    chain = [rng.getrandbits(64)]
    for _ in range(400):
        chain.append(flip_random_bits(rng, chain[-1], rng.choice((3, 4, 4, 4, 5))))
    fingerprints = {value - 2**63: value - 2**63 for value in dense_cluster + chain}

    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = find_hamming_edges(
        fingerprints_df, segments=segments, tile_rows=tile_rows
    ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )


def test_clique_is_not_expanded_into_all_pairs(spark):
    rows = [(1 << a | 1 << b,) for a in range(63) for b in range(a)]
    assert find_hamming_edges(
        spark.createDataFrame(rows, "fingerprint long")
    ).count() < 40 * len(rows)


def test_deduplication_keeps_one_document_per_group_and_shuffles_texts_once(
    spark, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    original = prose("original", 3000)
    duplicates = [
        make_document(100 + i, original.upper() if i % 2 else original)
        for i in range(300)
    ]
    rows = [
        *duplicates,
        make_document(99, f"{original} again"),
        *(make_document(i, prose(i)) for i in range(50)),
    ]
    deduplicated_df = drop_near_duplicates(make_df(spark, rows))
    assert (
        get_physical_plan(deduplicated_df).count("Exchange") == 2
    ), "one for each side of the join"
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [*range(50), 99]


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    docs_df = with_conflicting_columns(
        make_df(spark, make_documents_with_invalid_ids())
    )
    groups = [
        (row.doc_id, row.component_id)
        for row in find_near_duplicate_groups(docs_df).collect()
    ]
    assert_same_rows(
        groups,
        [(n, n) for n in (0, 1, 2, 2, 2, 3, 3, 4, 5)]
        + [(None, 1)]
        + [(None, None)] * 3,
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id").collect(),
        [(n,) for n in (0, 1, 2, 3, 3, 4, 5, None, None)],
    )
