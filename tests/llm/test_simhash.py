"""Tests for SimHash fingerprints, near-pair search and connected components, using brute-force references."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.llm.support import to_multiset, documents, make_edge_case_rows, generate_text
from tests.support import make_df
from tillcast.llm import queries
from tillcast.llm.components import find_connected_components
from tillcast.llm.corpus import DOCUMENTS
from tillcast.llm.hamming import find_near_pairs
from tillcast.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from tillcast.operators import movement


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_near_pairs(fingerprints, max_distance):
    pairs = combinations(sorted(fingerprints), 2)
    return [
        (low, high)
        for low, high in pairs
        if ((low ^ high) % 2**64).bit_count() <= max_distance
    ]


def reference_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(roots[endpoint] for endpoint in edge)
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def reference_duplicate_groups(rows):
    """Return each row's id, its fingerprint, and the smallest fingerprint in its connected component."""
    fingerprints = [reference_simhash(text) for _, text, *_ in rows]
    roots = reference_component_roots(
        fingerprints, brute_force_near_pairs(set(fingerprints), 2)
    )
    return [
        (row[0], fingerprint, roots[fingerprint])
        for row, fingerprint in zip(rows, fingerprints)
    ]


def expected_rows(rows):
    groups = reference_duplicate_groups(rows)

    def get_group_id(root):
        return min(
            (
                doc_id
                for doc_id, _, doc_root in groups
                if doc_root == root and doc_id is not None
            ),
            default=None,
        )

    return [
        (doc_id, f"{fingerprint:016x}", get_group_id(root))
        for doc_id, fingerprint, root in groups
    ]


def make_clustered_fingerprints():
    """Generate random fingerprints plus clusters around all zeros, all ones and a random center."""
    rng = random.Random(0)
    fingerprints = {rng.getrandbits(64) for _ in range(100)}
    for center in (0, 2**64 - 1, rng.getrandbits(64)):
        for bits in (range(64), range(60, 64), [*range(6), 31, 32]):
            fingerprints |= {
                center ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 3)))
                for _ in range(60)
            }
    return [fingerprint - 2**64 * (fingerprint >> 63) for fingerprint in fingerprints]


@pytest.mark.parametrize(
    ("distance", "bucket_codes"),
    [(0, 256), (1, 20), (2, 256), (2, 20), (2, 1), (3, 5), (4, 40)],
)
def test_finds_all_near_pairs_regardless_of_bucket_size(spark, distance, bucket_codes):
    fingerprints = make_clustered_fingerprints()
    pairs_df = find_near_pairs(
        make_df(spark, "code bigint", [(fingerprint,) for fingerprint in fingerprints]),
        distance,
        bucket_codes,
    )
    assert to_multiset(pairs_df) == to_multiset(
        brute_force_near_pairs(fingerprints, distance)
    )


def test_connected_components_of_chain_and_star_with_low_broadcast_key_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(movement, "HOT_KEYS", 3)
    chain = random.Random(1).sample(range(-60, 60), 120)
    edges = [
        *map(sorted, zip(chain, chain[1:])),
        *((n, 999) for n in range(100, 300)),
        (400, 401),
    ]
    roots_df = find_connected_components(
        make_df(spark, "low bigint, high bigint", [tuple(edge) for edge in edges])
    )
    assert to_multiset(roots_df) == to_multiset(
        reference_component_roots(
            {node for edge in edges for node in edge}, edges
        ).items()
    )


def test_simhash_matches_reference_across_multiple_shingle_batches():
    text = "a b c d " * 40_000
    assert int.from_bytes(simhash(text.encode())) == reference_simhash(text)


def test_edge_case_duplicate_groups_match_brute_force(odd_docs):
    assert to_multiset(find_near_duplicate_groups(odd_docs)) == to_multiset(
        expected_rows(make_edge_case_rows())
    )


def test_keeps_exactly_one_row_per_duplicate_group(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    group_ids = {
        root: row[2]
        for (_, _, root), row in zip(
            reference_duplicate_groups(make_edge_case_rows()),
            expected_rows(make_edge_case_rows()),
        )
    }
    assert deduplicated_df.columns == odd_docs.columns
    assert to_multiset(deduplicated_df.select("doc_id", "key")) == to_multiset(
        (group_id, "extra") for group_id in group_ids.values()
    )


def test_near_duplicates_are_grouped_transitively(spark):
    words = generate_text("original", 2500).split()
    texts = [" ".join(words[: len(words) - 4 * n]) for n in range(25)]
    rows = [
        (n, text, "en", "web")
        for n, text in enumerate([*texts, generate_text("unrelated")])
    ]
    expected = expected_rows(rows)
    assert len({group_id for *_, group_id in expected}) < len(
        {fingerprint for _, fingerprint, _ in expected}
    )
    assert to_multiset(
        find_near_duplicate_groups(documents(spark, rows))
    ) == to_multiset(expected)


def test_empty_input_returns_no_rows(no_docs):
    assert (
        find_near_duplicate_groups(no_docs).collect() == []
        and drop_near_duplicates(no_docs).collect() == []
    )


def test_near_duplicates_query_matches_brute_force(spark, small_dir):
    rows = DOCUMENTS.load(spark, small_dir).collect()
    assert to_multiset(queries.near_duplicates(spark, small_dir)) == to_multiset(
        expected_rows(rows)
    )
