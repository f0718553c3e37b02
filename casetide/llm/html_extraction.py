"""Extract the main text of web pages with two-pass block classification (Pomikálek, 2011).

The first pass classifies each block independently by length, stop word density and link density.
Prose is kept and links are dropped. Short blocks carry too little signal, so in the second pass
they inherit the label of their nearest classified neighbours.

Markup is used where available: blocks marked as menus, adverts or comments are dropped, and the
article boundaries count as kept neighbours. The article is an element explicitly marked as one, or
else the innermost element that starts with the headline and contains most of the text.
"""

from collections.abc import Collection, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.llm.documents import whole_text
from casetide.llm.html_blocks import HEADING_TAGS, TEXT_TAGS, Block, parse_page
from casetide.llm.html_outline import (
    LINK_BLOCK_DENSITY,
    SHORT_BLOCK_CHARS,
    apply_outline,
)

# The most common function words in English, French, German and Spanish.
STOP_WORDS = frozenset("""
    a about after all also an and are as at be been but by can for from had has have he her his i
    if in into is it its more not of on or our she so than that the their there they this to was we
    were what when which who will with would you
    à au aux avec ce ces dans de des du elle en est et il je la le les mais ne nous ou par pas plus
    pour que qui se son sont sur un une vous
    als auch auf aus bei das dass dem den der die ein eine er es für hat ich im ist mit nach nicht
    sich sie sind und von war wie wird zu
    al como con del el las lo los más no o para pero por su sus una y
    """.split())
PUNCTUATION = ".,;:!?\"'()«»“”¿¡"

LONG_BLOCK_CHARS = 200
LOW_STOP_WORD_DENSITY = 0.10
HIGH_STOP_WORD_DENSITY = 0.15
HIGH_LINK_DENSITY = 0.25

GOOD = "good"
NEAR_GOOD = "near good"
UNSURE = "unsure"
BAD = "bad"


def _classify_context_free(block: Block, stop_words: Collection[str]) -> str:
    """Classify a block independently of its neighbours (first pass)."""
    if block.furniture or block.link_density > LINK_BLOCK_DENSITY:
        return BAD
    words = block.text.lower().split()
    density = sum(word.strip(PUNCTUATION) in stop_words for word in words) / len(words)
    if len(block.text) >= LONG_BLOCK_CHARS and density >= HIGH_STOP_WORD_DENSITY:
        return GOOD
    if block.link_density > HIGH_LINK_DENSITY and not block.in_article:
        return BAD
    return (
        NEAR_GOOD
        if len(block.text) >= SHORT_BLOCK_CHARS and density >= LOW_STOP_WORD_DENSITY
        else UNSURE
    )


def _nearest_classified_blocks(
    labelled: Sequence[tuple[Block, str]], edge_label: str
) -> list[tuple[Block | None, str]]:
    """For each block, return the nearest preceding `GOOD` or `BAD` block and its label."""
    nearest = accumulate(
        labelled,
        lambda acc, x: x if x[1] in (GOOD, BAD) else acc,
        initial=(None, edge_label),
    )
    return list(nearest)[:-1]


def _classify_by_neighbours(
    labelled: Sequence[tuple[Block, str]], pending_label: str, edge_label: str
) -> Iterator[tuple]:
    """Reclassify blocks labelled ``pending_label`` based on their neighbours (second pass).

    Between a kept and a dropped neighbour, prose and headings of kept text are retained. Any other
    block is retained if it is a paragraph in the same container as its kept neighbour.
    """
    preceding = _nearest_classified_blocks(labelled, edge_label)
    following = _nearest_classified_blocks(labelled[::-1], edge_label)[::-1]
    for (block, label), before, after in zip(labelled, preceding, following):
        if label == pending_label:
            good_neighbours = [
                neighbour
                for neighbour, neighbour_label in (before, after)
                if neighbour_label == GOOD
            ]
            if len(good_neighbours) != 1 or label == NEAR_GOOD:
                keep = bool(good_neighbours)
            elif block.tag in HEADING_TAGS:
                keep = after[1] == GOOD or (
                    block.tag == "h1" and good_neighbours[0] is None
                )
            else:
                keep = (
                    block.tag in TEXT_TAGS
                    and (good_neighbours[0] or block).container == block.container
                )
            label = GOOD if keep else BAD
        yield block, label


def main_text(html: str, stop_words: Collection[str] = STOP_WORDS) -> str:
    """Return a page's article text in document order, one block per line."""
    blocks = apply_outline(parse_page(html))
    labelled = [(block, _classify_context_free(block, stop_words)) for block in blocks]
    article_labels = {label for block, label in labelled if block.in_article} - {BAD}
    non_article_labels = {label for block, label in labelled if not block.in_article}
    has_title = any(block.in_article and block.tag == "h1" for block in blocks)
    edge_label = BAD
    if GOOD in article_labels or (
        article_labels and (has_title or GOOD not in non_article_labels)
    ):
        edge_label = GOOD
        labelled = [
            pair for pair in labelled if pair[0].in_article and not pair[0].furniture
        ]
    elif GOOD not in non_article_labels:
        labelled = [
            (block, GOOD if label == NEAR_GOOD else label) for block, label in labelled
        ]
    for pending_label in (NEAR_GOOD, UNSURE):
        labelled = list(_classify_by_neighbours(labelled, pending_label, edge_label))
    return "\n".join(block.text for block, label in labelled if label == GOOD)


def extract_main_text(
    pages: DataFrame, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Extract main text from ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Pages are processed independently with no shuffle, so duplicate rows produce duplicate results
    and null ids or URLs pass through. The text is empty if the page is null, empty or has no
    article. Long pages are not truncated, and ties between equally large sections go to the first.
    Other columns are ignored. An empty table produces an empty result.
    """

    @F.arrow_udf("string")
    def extract(sources: pa.Array) -> pa.Array:
        return pa.array(
            (main_text(html.as_py(), stop_words) for html in sources), pa.string()
        )

    extracted = pages.select(
        "page_id", "url", extract(whole_text("html")).alias("text")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
