"""Locate a page's main article from its headings and element nesting."""

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate

from casetide.llm.html_blocks import HEADING_TAGS, Block, Page

SHORT_BLOCK_CHARS = 70
LINK_BLOCK_DENSITY = 0.5
# Common comment section headings in English, French, German and Spanish.
COMMENTS_HEADING = re.compile(
    r"(\d+ )?((readers?|user) )?(comments|commentaires|(leser)?kommentare|comentarios)[ (\d):]*"
    r"|\d+ (comment|repl(y|ies)|responses?)|leave a (comment|reply)",
    re.IGNORECASE,
)
# Sentinel element number for boilerplate that is identified only by its heading.
UNDER_HEADING = -1


def _prose_chars(block: Block) -> int:
    """Return the number of non-link characters in a block, or 0 for a heading."""
    return (
        0
        if block.tag in HEADING_TAGS
        else round(len(block.text) * (1 - block.link_density))
    )


def _count_chars_by(blocks: Sequence[Block], field: str) -> Counter:
    chars = Counter()
    for block in blocks:
        chars[getattr(block, field)] += _prose_chars(block)
    return chars


def _unmark_content_wrapper(blocks: list[Block]) -> list[Block]:
    """Clear the boilerplate marker from an element that contains a headline and the most text."""
    for wrapper, chars in _count_chars_by(blocks, "furniture").most_common(1):
        if chars >= SHORT_BLOCK_CHARS and any(
            b.tag == "h1" and b.furniture == wrapper for b in blocks
        ):
            return [
                b._replace(furniture=0) if b.furniture == wrapper else b for b in blocks
            ]
    return blocks


def _mark_comment_sections(blocks: list[Block]) -> Iterator[Block]:
    """Mark a section as boilerplate if it follows prose and has a reader comments heading."""
    section_tag, has_prose = "", False
    for block in blocks:
        if block.tag in HEADING_TAGS and not block.furniture:
            if (
                has_prose
                and not block.link_density
                and COMMENTS_HEADING.fullmatch(block.text)
            ):
                section_tag = min(section_tag or block.tag, block.tag)
            elif block.tag <= section_tag or block.tag == "h1":
                section_tag, has_prose = "", False
        has_prose = has_prose or (
            not block.furniture and _prose_chars(block) >= SHORT_BLOCK_CHARS
        )
        yield block._replace(furniture=UNDER_HEADING) if section_tag else block


def _narrow_to_main_articles(blocks: list[Block]) -> list[Block]:
    """Restrict ``in_article`` to articles with a headline; the others are teasers or comments."""
    content = [block for block in blocks if block.article and not block.furniture]
    chars = _count_chars_by(content, "article")
    main_ids = {
        b.article
        for b in content
        if b.tag == "h1" and chars[b.article] >= SHORT_BLOCK_CHARS
    }
    return (
        [b._replace(in_article=b.article in main_ids) for b in blocks]
        if main_ids
        else blocks
    )


def _headline_section_range(blocks: list[Block], headline_idx: int) -> range:
    """Return the range of a headline, its siblings and any prose before the next link block."""
    container = blocks[headline_idx].container
    stop = 1 + max(
        idx for idx, block in enumerate(blocks) if block.container == container
    )
    for idx, block in enumerate(blocks[stop:], stop):
        if block.furniture:
            continue
        if block.link_density > LINK_BLOCK_DENSITY:
            break
        if _prose_chars(block) >= SHORT_BLOCK_CHARS:
            stop = idx + 1
    return range(headline_idx, stop)


def _contiguous_prose_chars(chars: list[int]) -> list[int]:
    """Count the characters from each index up to the next short block, with a trailing 0."""
    runs = accumulate(
        chars[::-1], lambda acc, n: acc + n if n >= SHORT_BLOCK_CHARS else 0, initial=0
    )
    return list(runs)[::-1]


def _find_article_element(blocks: list[Block], elements: list[range]) -> range:
    """Find the innermost element with a leading headline and as much prose as any container.

    The headline is an ``<h1>``, falling back to ``<h2>``. Article fragments are skipped: a section
    with same-level sections outside it, or a title and lead paragraph followed by more prose.
    """
    content = [block for block in blocks if not block.furniture]
    headline_tag = "h1" if any(block.tag == "h1" for block in content) else "h2"
    headlines = [
        idx for idx, b in enumerate(blocks) if b.tag == headline_tag and not b.furniture
    ]
    if not headlines:
        return range(0)
    chars_by_container = _count_chars_by(content, "container")
    min_chars = max(SHORT_BLOCK_CHARS, *chars_by_container.values())
    if chars_by_container[blocks[headlines[0]].container] == min_chars:
        elements = [*elements, _headline_section_range(blocks, headlines[0])]
    chars = [0 if block.furniture else _prose_chars(block) for block in blocks]
    prefix_sums = list(accumulate(chars, initial=0))
    run_chars = _contiguous_prose_chars(chars)
    # An <h1> with no prose after it is usually the site name.
    section_starts = [
        idx for idx in headlines if headline_tag == "h2" or run_chars[idx + 1]
    ]

    def is_article(element: range) -> bool:
        headline = headlines[
            min(bisect_left(headlines, element.start), len(headlines) - 1)
        ]
        starts_with_headline = (
            headline in element
            and prefix_sums[headline] - prefix_sums[element.start] < SHORT_BLOCK_CHARS
        )
        n_chars = prefix_sums[element.stop] - prefix_sums[element.start]
        is_lead = element.stop == headline + 2 and run_chars[element.stop] > n_chars
        is_section = any(
            idx not in element for idx in section_starts[:1] + section_starts[-1:]
        )
        return (
            starts_with_headline
            and n_chars >= min_chars
            and not is_lead
            and not is_section
        )

    candidates = (element for element in elements if len(element) < len(blocks))
    return next(filter(is_article, candidates), range(0))


def apply_outline(page: Page) -> list[Block]:
    """Return a page's blocks with ``in_article`` and ``furniture`` corrected from its outline."""
    if any(block.in_article and not block.furniture for block in page.blocks):
        return _narrow_to_main_articles(list(_mark_comment_sections(page.blocks)))
    blocks = list(_mark_comment_sections(_unmark_content_wrapper(page.blocks)))
    article_range = _find_article_element(blocks, page.elements)
    return [
        block._replace(in_article=idx in article_range)
        for idx, block in enumerate(blocks)
    ]
