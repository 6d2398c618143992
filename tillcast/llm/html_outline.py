"""Detect article boundaries from a page's headings and element nesting."""

import re
from collections.abc import Iterator

from tillcast.llm.html_blocks import HEADING_TAGS, Block

# Comment section headings in English, German, French and Spanish, with counts and punctuation stripped.
COMMENT_HEADINGS = frozenset(
    "comment, comments, reader comments, replies, leave a comment, leave a reply, "
    "kommentar, kommentare, leserkommentare, commentaire, commentaires, comentario, comentarios".split(
        ", "
    )
)
LETTERS_PATTERN = re.compile(r"[^\W\d_]+")


def find_comment_sections(blocks: list[Block]) -> Iterator[range]:
    """Yield the block index ranges from a heading such as "3 comments" to the end of its parent element.

    If a heading of the same or higher rank follows in that element, the section is treated as article content.
    """
    start = None
    for i, block in enumerate(blocks):
        if start is not None and block.shared_depth < blocks[start].depth - 1:
            yield range(start, i)
            start = None
        if block.tag in HEADING_TAGS:
            if (
                block.tag != "h1"
                and " ".join(LETTERS_PATTERN.findall(block.text.lower()))
                in COMMENT_HEADINGS
            ):
                start = i if start is None else start
            elif start is not None and block.tag <= blocks[start].tag:
                start = None
    if start is not None:
        yield range(start, len(blocks))


def compute_article_mask(blocks: list[Block], weights: list[int]) -> list[bool]:
    """Return a mask of candidate article blocks. ``weights`` holds the block lengths, with 0 for rejected blocks.

    Use the page's article markup if it contains the title or most of the text. Otherwise use the title's
    innermost ancestor that contains most of the text, falling back to the whole page.
    """
    markup_mask = [block.in_article for block in blocks]
    title_indices = [
        i for i, block in enumerate(blocks) if block.tag == "h1" and weights[i]
    ]
    article_weight = sum(
        weight for weight, in_article in zip(weights, markup_mask) if in_article
    )
    if 2 * article_weight > sum(weights) or any(markup_mask[i] for i in title_indices):
        return markup_mask
    # A <section> is only part of a larger document, and a page with several titles has no single article.
    if len(title_indices) != 1 or blocks[title_indices[0]].in_section:
        return [True] * len(blocks)
    container_range = _find_main_container(blocks, weights, title_indices[0])
    return [i in container_range for i in range(len(blocks))]


def _find_main_container(
    blocks: list[Block], weights: list[int], title_idx: int
) -> range:
    """Return the block range of the innermost ancestor of block ``title_idx`` with over half of the total weight."""
    start = title_idx
    stop = title_idx + 1
    weight_needed = sum(weights) / 2 - weights[title_idx]
    for depth in reversed(range(blocks[title_idx].depth)):
        while start and blocks[start].shared_depth >= depth:
            start -= 1
            weight_needed -= weights[start]
        while stop < len(blocks) and blocks[stop].shared_depth >= depth:
            weight_needed -= weights[stop]
            stop += 1
        if weight_needed < 0 and stop > title_idx + 1:
            break
    return range(start, stop)
