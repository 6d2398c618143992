"""Merkle trees over paragraphs and sections, implemented as column expressions.

Equal roots mean equal texts. When roots differ, only the sections with different digests are traversed
to find the edited paragraphs.

Paragraphs are delimited by line feeds. A section ends after a blank paragraph, or after one whose last
16 digest bits are divisible by `SECTION_PARAGRAPHS`. With this content-defined chunking, inserting a
paragraph changes only the section that contains it.

Many texts are a single paragraph, so each paragraph also stores a short hash per sentence to measure
how much of it is unchanged after an edit. These short hashes are never used to decide text equality.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.arrays import array_sum, bind, make_struct
from tillcast.llm.corpus import sanitize_text

# Average number of paragraphs per section for text without blank lines.
SECTION_PARAGRAPHS = 4

# Sentence terminators for Latin scripts, Chinese and Japanese.
SENTENCE_ENDS = (". ", "! ", "? ", "。")

# Tree comparison packs each node into one integer: its weight in this many low bits, a partial hash in the rest.
WEIGHT_BITS = 31


def _digest(level: str, content: Column) -> Column:
    """Return a hex SHA-256 digest. The level prefix prevents a paragraph from colliding with a section."""
    return F.sha2(F.concat_ws("", F.lit(f"{level}:"), content), 256)


def _split_sentences(paragraph: Column) -> Column:
    """Split a paragraph into sentences losslessly. Inserting delimiters is much faster than a lookbehind regex."""
    delimited = reduce(
        lambda text, end: F.replace(text, F.lit(end), F.lit(f"{end}\n")),
        SENTENCE_ENDS,
        paragraph,
    )
    return F.split(delimited, "\n")


def build_merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of a non-null text as a struct of ``root`` and ``sections``.

    Each section has a ``digest``, a zero-based ``number`` and its ``paragraphs``. Each paragraph has a
    ``digest``, a zero-based ``number`` within the whole text, its length ``n_chars`` and its ``sentences``.
    Each sentence has a 64-bit ``digest`` and ``n_chars``.
    """

    def build_sentence(sentence: Column) -> Column:
        return make_struct(digest=F.xxhash64(sentence), n_chars=F.length(sentence))

    def build_leaf(paragraph: Column, index: Column) -> Column:
        return make_struct(
            digest=_digest("paragraph", paragraph),
            number=index,
            n_chars=F.length(paragraph),
            sentences=F.transform(_split_sentences(paragraph), build_sentence),
        )

    def build_sections(leaves: Column) -> Column:
        def is_section_end(paragraph: Column) -> Column:
            is_hash_boundary = (
                F.conv(F.substring(paragraph["digest"], -4, 4), 16, 10).cast("int")
                % SECTION_PARAGRAPHS
                == 0
            )
            return (
                is_hash_boundary
                | (paragraph["n_chars"] == 0)
                | (paragraph["number"] == F.size(leaves) - 1)
            )

        def build_section(ends: Column, index: Column) -> Column:
            start = F.coalesce(F.get(ends, index - 1) + 1, F.lit(0))
            return bind(
                F.slice(leaves, start + 1, ends[index] + 1 - start),
                lambda children: make_struct(
                    digest=_digest("section", children["digest"]),
                    number=index,
                    paragraphs=children,
                ),
            )

        section_ends = F.filter(leaves, is_section_end)["number"]
        return bind(
            section_ends,
            lambda ends: F.transform(ends, lambda _, index: build_section(ends, index)),
        )

    sections = bind(F.transform(F.split(text, "\n"), build_leaf), build_sections)
    return bind(
        sections,
        lambda children: make_struct(
            root=_digest("root", children["digest"]), sections=children
        ),
    )


def fingerprint_documents(docs_df: DataFrame) -> DataFrame:
    """Add each document's `build_merkle_tree` result as ``tree`` and its root digest as ``fingerprint``.

    Null text is treated as empty, giving a single empty paragraph. Texts are never truncated, and rows
    are hashed independently without a shuffle. Other columns are preserved.
    """
    return docs_df.withColumn("tree", build_merkle_tree(sanitize_text())).withColumn(
        "fingerprint", F.col("tree.root")
    )


def tree_similarity(left: Column, right: Column) -> Column:
    """Compute the weighted Jaccard similarity of the nodes of two trees.

    Sentences are weighted by length; paragraphs, sections and roots have weight 1. Duplicates count once.
    Barring hash collisions, the result is 1 only for equal texts, and 0 for texts with no common sentence.
    """

    def encode_node(digest: Column, weight: Column) -> Column:
        # Set operations run in linear time on integers, but not on structs.
        return F.shiftleft(digest, WEIGHT_BITS).bitwiseOR(weight)

    def encode_tree(tree: Column) -> Column:
        paragraphs = _flatten_paragraphs(tree)
        digests = F.concat(
            paragraphs["digest"], tree["sections"]["digest"], F.array(tree["root"])
        )
        return F.concat(
            F.transform(
                F.flatten(paragraphs["sentences"]),
                lambda node: encode_node(node["digest"], node["n_chars"]),
            ),
            F.transform(
                digests, lambda digest: encode_node(F.xxhash64(digest), F.lit(1))
            ),
        )

    def sum_weights(nodes: Column) -> Column:
        return F.aggregate(
            nodes,
            F.lit(0.0),
            lambda acc, node: acc + node.bitwiseAND((1 << WEIGHT_BITS) - 1),
        )

    return bind(
        F.transform(F.array(left, right), encode_tree),
        lambda pair: sum_weights(F.array_intersect(pair[0], pair[1]))
        / sum_weights(F.array_union(pair[0], pair[1])),
    )


def first_changed_paragraph(old: Column, new: Column) -> Column:
    """Return the index of the first paragraph that differs between two trees, or null if they are equal.

    Only the first differing section is searched.
    """

    def search_section(section_index: Column) -> Column:
        old_leaves, new_leaves = (
            F.get(tree["sections"], section_index)["paragraphs"] for tree in (old, new)
        )
        return F.coalesce(old_leaves, new_leaves)[0]["number"] + F.zeroifnull(
            _first_difference(old_leaves, new_leaves)
        )

    return F.when(
        old["root"] != new["root"],
        bind(_first_difference(old["sections"], new["sections"]), search_section),
    )


def first_edit_offset(old: Column, new: Column) -> Column:
    """Return the code point offset of the first sentence that differs between two trees, or null if they are equal.

    Only the paragraph found by `first_changed_paragraph` is searched.
    """

    def prefix_length(nodes: Column, count: Column) -> Column:
        return F.zeroifnull(array_sum(F.slice(nodes, 1, count)["n_chars"])).cast("long")

    def search_paragraph(index: Column) -> Column:
        old_sentences, new_sentences = (
            F.get(_flatten_paragraphs(tree), index)["sentences"] for tree in (old, new)
        )
        n_unchanged = F.greatest(
            _first_difference(old_sentences, new_sentences), F.lit(0)
        )
        return (
            prefix_length(_flatten_paragraphs(old), index)
            + index
            + prefix_length(old_sentences, n_unchanged)
        )

    return bind(first_changed_paragraph(old, new), search_paragraph)


def _flatten_paragraphs(tree: Column) -> Column:
    return F.flatten(tree["sections"]["paragraphs"])


def _first_difference(left: Column, right: Column) -> Column:
    """Return the first index at which two node arrays differ, or -1 if they are equal."""
    return (
        F.array_position(
            F.zip_with(left["digest"], right["digest"], F.equal_null), False
        ).cast("int")
        - 1
    )


def locate_edits(
    versions_df: DataFrame, old_col: str = "old_tree", new_col: str = "new_tree"
) -> DataFrame:
    """Find the paragraphs that differ between the two trees of each ``doc_id``, without reading the texts.

    Returns ``doc_id``, ``change`` (``removed`` from the old text or ``added`` in the new one), and the
    ``section``, ``paragraph`` and ``n_chars`` in that text. A modified paragraph is both removed and added;
    a moved one is neither. For duplicate paragraphs, only unmatched occurrences are reported. Equal roots
    produce no rows, a null tree has no paragraphs, and duplicate input rows are reported once.
    """
    old_root = F.col(old_col)["root"]
    new_root = F.col(new_col)["root"]
    sides = F.array(
        make_struct(change=F.lit("removed"), tree=F.col(old_col)),
        make_struct(change=F.lit("added"), tree=F.col(new_col)),
    )
    pair_key = make_struct(doc_id=F.col("doc_id"), old=old_root, new=new_root)
    changed_df = (
        versions_df.filter(~old_root.eqNullSafe(new_root))
        .select(pair_key.alias("pair"), F.inline(sides))
        .distinct()
    )
    sections_df = _find_unmatched_nodes(
        changed_df.select("pair", "change", F.inline("tree.sections"))
    )
    paragraphs_df = _find_unmatched_nodes(
        sections_df.select(
            "pair", "change", F.col("number").alias("section"), F.inline("paragraphs")
        )
    )
    return paragraphs_df.select(
        "pair.doc_id",
        "change",
        "section",
        F.col("number").alias("paragraph"),
        "n_chars",
    )


def _find_unmatched_nodes(nodes_df: DataFrame) -> DataFrame:
    """Match nodes by digest, in order, across the two sides of each pair and return the unmatched ones."""
    pair_window = Window.partitionBy("pair", "digest")
    side_window = Window.partitionBy("pair", "digest", "change")
    counted_df = nodes_df.withColumn("in_both", F.count("*").over(pair_window))
    other_side_count = F.col("in_both") - F.count("*").over(side_window)
    is_unmatched = F.row_number().over(side_window.orderBy("number")) > other_side_count
    return (
        counted_df.withColumn("surplus", is_unmatched)
        .filter("surplus")
        .drop("in_both", "surplus")
    )
