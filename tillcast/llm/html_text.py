"""Extract the main text of web pages with two-pass block classification (based on Pomikálek, 2011).

The first pass labels each block by its length, stop word density and link density. The second pass
resolves the remaining ambiguous blocks using their nearest good or bad neighbours.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.batches import with_computed_columns
from tillcast.llm.corpus import sanitize_text
from tillcast.llm.html_blocks import HEADING_TAGS, PROSE_TAGS, Block, parse_blocks
from tillcast.llm.html_outline import compute_article_mask, find_comment_sections

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on are as with be by at this from or an not but have has had were which
    they we you he she his her their its will would can been
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch es werden aus er hat dass
    sie nach wird bei einer um am sind noch wie
    de la le et les en un du une que est pour qui dans par plus pas au sur ne se ce il sont avec ou aux elle mais
    nous vous cette son
    el y los del las por con no una su para al lo como más pero sus ya o este esta entre cuando muy sin sobre
    """.split())
WORD_PUNCTUATION = ".,;:!?\"'()"

GOOD = "good"
BAD = "bad"
NEAR_GOOD = "near good"
DOUBTFUL = "doubtful"


@dataclass(frozen=True)
class BlockThresholds:
    """Thresholds for first-pass block classification. Lengths are in characters."""

    short_length: int = 70
    long_length: int = 200
    few_stop_words: float = 0.10
    many_stop_words: float = 0.20
    max_link_density: float = 0.20
    link_list_density: float = 0.65
    stop_words: frozenset[str] = STOP_WORDS

    def stop_word_density(self, text: str) -> float:
        """Return the fraction of words that are stop words. The text must not be empty."""
        words = text.lower().split()
        return sum(
            [word.strip(WORD_PUNCTUATION) in self.stop_words for word in words]
        ) / len(words)

    def label(self, block: Block) -> str:
        """Label a block without context. Low-scoring content in prose tags, such as code, is labelled doubtful."""
        if block.in_furniture:
            return BAD
        if block.link_density > self.link_list_density:
            return DOUBTFUL if block.tag == "h1" and block.in_article else BAD
        fallback_label = (
            DOUBTFUL if block.in_article or block.tag in PROSE_TAGS else BAD
        )
        if block.link_density > self.max_link_density:
            return fallback_label
        if len(block.text) < self.short_length:
            return DOUBTFUL
        density = self.stop_word_density(block.text)
        if density < self.few_stop_words:
            return fallback_label
        return (
            GOOD
            if density >= self.many_stop_words and len(block.text) >= self.long_length
            else NEAR_GOOD
        )


def extract_article_text(
    html: str, thresholds: BlockThresholds = BlockThresholds()
) -> str:
    """Return a page's article text in document order, one block per line."""
    blocks = parse_blocks(html)
    keep_mask = classify_by_context(blocks, label_blocks(blocks, thresholds))
    return "\n".join(block.text for block, keep in zip(blocks, keep_mask) if keep)


def label_blocks(blocks: list[Block], thresholds: BlockThresholds) -> list[str]:
    """Assign an initial label to each block (first pass).

    Reader comments and blocks outside the article element are labelled bad. If no block is good, as in
    a short note or a language without known stop words, the best candidate is promoted to good.
    """
    labels = [thresholds.label(block) for block in blocks]
    for section in find_comment_sections(blocks):
        labels[section.start : section.stop] = [BAD] * len(section)
    weights = [
        0 if label == BAD else len(block.text) for block, label in zip(blocks, labels)
    ]
    labels = [
        label if in_article else BAD
        for label, in_article in zip(labels, compute_article_mask(blocks, weights))
    ]
    candidates = [i for i, label in enumerate(labels) if label != BAD]
    if candidates and GOOD not in labels:
        labels[
            max(
                candidates,
                key=lambda i: (blocks[i].tag in PROSE_TAGS, len(blocks[i].text)),
            )
        ] = GOOD
    return labels


class Neighbours(NamedTuple):
    """Context on one side of a block: the nearest good/bad label and the depth shared with the nearest of each."""

    nearest: str
    good_depth: int
    bad_depth: int


def classify_by_context(blocks: list[Block], labels: list[str]) -> list[bool]:
    """Return whether to keep each block, based on its neighbours (second pass).

    An ambiguous block is kept between two good neighbours, and a heading is kept before one. Otherwise
    the decision follows the good or bad neighbour that shares the most DOM ancestors with the block.
    This keeps a short final line with its article instead of dropping it with the footer.
    """
    shared_depths = [block.shared_depth for block in blocks]
    before = _find_preceding_neighbours(labels, shared_depths)
    after = reversed(
        list(_find_preceding_neighbours(reversed(labels), [0, *shared_depths[:0:-1]]))
    )
    return list(map(_should_keep_block, blocks, labels, before, after))


def _find_preceding_neighbours(
    labels: Iterable[str], shared_depths: Iterable[int]
) -> Iterator[Neighbours]:
    """Yield each block's preceding neighbours. The page boundary counts as a bad block with shared depth 0."""
    nearest, prev_label, depths = BAD, None, {GOOD: -1, BAD: 0}
    for label, shared_depth in zip(labels, shared_depths):
        depths = {
            kind: shared_depth if kind == prev_label else min(depth, shared_depth)
            for kind, depth in depths.items()
        }
        yield Neighbours(nearest, depths[GOOD], depths[BAD])
        prev_label = label
        if label in depths:
            nearest = label


def _should_keep_block(
    block: Block, label: str, before: Neighbours, after: Neighbours
) -> bool:
    if label in (GOOD, BAD):
        return label == GOOD
    n_good_neighbours = (before.nearest, after.nearest).count(GOOD)
    is_title = block.tag == "h1" and block.in_article
    if (
        n_good_neighbours == 2
        or is_title
        or (block.tag in HEADING_TAGS and after.nearest == GOOD)
    ):
        return True
    good_depth = max(before.good_depth, after.good_depth)
    bad_depth = max(before.bad_depth, after.bad_depth)
    in_main_content = block.in_article or good_depth >= block.depth - 1
    is_prose = block.tag in PROSE_TAGS or (
        label == NEAR_GOOD and n_good_neighbours == 1
    )
    if good_depth == bad_depth:
        return in_main_content and is_prose
    return good_depth > bad_depth and (in_main_content or is_prose)


def extract_main_text(
    pages_df: DataFrame, thresholds: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """Apply `extract_article_text` to ``html``, adding ``text`` and its length in code points as ``n_chars``.

    Null, empty and boilerplate-only pages produce empty text. Malformed HTML is parsed on a best-effort
    basis. Pages are never truncated, and rows are processed independently without a shuffle.
    Other columns are preserved.
    """

    def extract_batch(htmls: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [extract_article_text(html, thresholds) for html in htmls.to_pylist()],
                pa.string(),
            )
        ]

    extracted_df = with_computed_columns(
        pages_df, sanitize_text("html"), "text string", extract_batch
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))
