"""Tests for Merkle trees and edit detection, using trees built with hashlib as a reference."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    to_multiset,
    documents,
    make_edge_case_rows,
    get_physical_plan,
)
from tests.support import make_df
from tillcast.llm.merkle import (
    first_edit_offset,
    fingerprint_documents,
    first_changed_paragraph,
    tree_similarity,
    locate_edits,
    build_merkle_tree,
)

LINES = [f"paragraph number {n}" for n in range(60)]
SENTENCES = [
    f"Sentence nº {n:02}{suffix}"
    for n, suffix in enumerate([". ", "! ", "? ", "x。"] * 10)
]


def reference_merkle_root(text):
    def digest(level, parts):
        return hashlib.sha256(f"{level}:{''.join(parts)}".encode()).hexdigest()

    sections = [[]]
    for paragraph in (text or "").split("\n"):
        sections[-1].append(digest("paragraph", paragraph))
        if not paragraph or int(sections[-1][-1], 16) % 4 == 0:
            sections.append([])
    return digest("root", (digest("section", leaves) for leaves in sections if leaves))


def make_versions_df(spark, pairs):
    rows = [
        (n, *(None if lines is None else "\n".join(lines) for lines in pair))
        for n, pair in enumerate(pairs)
    ]
    tree_columns = {
        f"{version}_tree": F.when(
            F.isnotnull(version), build_merkle_tree(F.col(version))
        )
        for version in ("old", "new")
    }
    return make_df(spark, "doc_id bigint, old string, new string", rows).withColumns(
        tree_columns
    )


def test_edge_case_fingerprints_match_reference_roots(odd_docs):
    fingerprinted_df = fingerprint_documents(odd_docs)
    expected = (
        (doc_id, reference_merkle_root(text), "extra")
        for doc_id, text, *_ in make_edge_case_rows()
    )
    assert to_multiset(
        fingerprinted_df.select("doc_id", "fingerprint", "number")
    ) == to_multiset(expected)
    assert not any(
        keyword in get_physical_plan(fingerprinted_df)
        for keyword in ("Exchange", "Python", "Arrow")
    )


def test_root_is_sensitive_to_line_breaks_and_order(spark):
    texts = [
        "a\nb",
        "b\na",
        "ab",
        "a\n\nb",
        "a\nb\n",
        "\na\nb",
        "a\r\nb",
        "a\nb\nb",
        "\n",
        "",
    ]
    assert fingerprint_documents(documents(spark, texts)).select(
        "fingerprint"
    ).distinct().count() == len(texts)


def test_hashes_all_paragraphs_of_large_document(spark):
    text = "\n".join(map(str, range(50_000)))
    assert fingerprint_documents(documents(spark, [text])).select(
        "fingerprint"
    ).first()[0] == reference_merkle_root(text)


def test_similarity_reflects_paragraph_overlap(spark):
    pairs = [
        (LINES, LINES),
        (LINES, LINES[::-1]),
        (LINES, LINES[:30]),
        (LINES, ["other"]),
        ([""], [""]),
    ]
    scores_df = (
        make_versions_df(spark, pairs)
        .orderBy("doc_id")
        .select(tree_similarity(F.col("old_tree"), F.col("new_tree")))
    )
    identical, reordered, half, unrelated, empty = (
        row[0] for row in scores_df.collect()
    )
    assert (
        (identical, unrelated, empty) == (1, 0, 1)
        and 0.9 < reordered < 1
        and half == pytest.approx(0.5, abs=0.02)
    )


def test_similarity_reflects_overlap_within_single_paragraph(spark):
    pairs = [
        (["".join(SENTENCES)], ["".join(SENTENCES[:num_unchanged]) + "Other."])
        for num_unchanged in (0, 10, 30)
    ]
    scores_df = (
        make_versions_df(spark, pairs)
        .orderBy("doc_id")
        .select(tree_similarity(F.col("old_tree"), F.col("new_tree")))
    )
    assert [row[0] for row in scores_df.collect()] == pytest.approx(
        [0, 0.25, 0.75], abs=0.02
    )


def test_edit_offset_is_start_of_first_changed_sentence(spark):
    prefix = [*LINES, ""]
    original = [*prefix, "".join(SENTENCES)]
    prefix_length = len("\n".join(prefix)) + 1
    edited_pairs = [
        (original, [*prefix, "".join([*SENTENCES[:n], "Now ", *SENTENCES[n:]])])
        for n in range(40)
    ]
    pairs = [
        *edited_pairs,
        (original, prefix),
        (prefix, original),
        (original, [""]),
        (original, original),
        (None, original),
    ]
    offsets_df = (
        make_versions_df(spark, pairs)
        .orderBy("doc_id")
        .select(first_edit_offset(F.col("old_tree"), F.col("new_tree")))
    )
    sentence_offsets = [prefix_length + len("".join(SENTENCES[:n])) for n in range(40)]
    assert [row[0] for row in offsets_df.collect()] == [
        *sentence_offsets,
        prefix_length,
        prefix_length,
        0,
        None,
        None,
    ]


def test_insertion_changes_only_one_section(spark):
    row = make_versions_df(spark, [(LINES, [*LINES[:5], "new", *LINES[5:]])]).first()
    old_digests, new_digests = (
        {section.digest for section in tree.sections}
        for tree in (row.old_tree, row.new_tree)
    )
    assert len(old_digests) > 8 and len(old_digests - new_digests) == 1


def test_finds_first_changed_paragraph_at_any_edit_or_truncation_point(spark):
    edited_pairs = [
        (LINES, [*LINES[:n], "changed", *LINES[n + 1 :]]) for n in range(60)
    ]
    truncated_pairs = [(LINES[:n], LINES) for n in range(1, 61)]
    result_df = (
        make_versions_df(spark, edited_pairs + truncated_pairs)
        .orderBy("doc_id")
        .select(first_changed_paragraph(F.col("old_tree"), F.col("new_tree")))
    )
    assert [row[0] for row in result_df.collect()] == [*range(60), *range(1, 60), None]


def test_locates_added_and_removed_paragraphs(spark):
    pairs = [
        (LINES, LINES),
        (LINES, [*LINES[:20], "changed", *LINES[21:]]),
        (LINES, [*LINES[:3], *LINES[4:50], "new", *LINES[50:]]),
        (LINES, [*LINES[:8], LINES[7], *LINES[8:]]),
        (None, ["only"]),
        (LINES, [*LINES[1:], LINES[0]]),
    ]
    versions_df = make_versions_df(spark, pairs)
    assert to_multiset(
        locate_edits(versions_df.union(versions_df)).drop("section")
    ) == to_multiset(
        [
            (1, "removed", 20, 19),
            (1, "added", 20, 7),
            (2, "removed", 3, 18),
            (2, "added", 49, 3),
            (3, "added", 8, 18),
            (4, "added", 0, 4),
        ]
    )


def test_empty_input_returns_no_rows(no_docs):
    assert fingerprint_documents(no_docs).collect() == []
