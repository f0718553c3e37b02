"""Finding and replacing spans of a text with SQL functions alone.

Offsets count code points from 0, and ends are exclusive. The work stays close to linear in the
length of the text, even with many thousands of spans in it.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SCAN_BLOCK = 128

Combine = Callable[[Column, Column], Column]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, computing ``value`` once even if the body uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _scan_short(values: Column, start: Column, combine: Combine) -> Column:
    def extend(results: Column, value: Column) -> Column:
        return F.concat(results, F.array(combine(F.element_at(results, -1), value)))

    return F.aggregate(values, F.array(start).cast("array<int>"), extend)


def _scan(values: Column, combine: Combine) -> Column:
    """0, followed by the running combination of an array of integers that are not negative.

    Extending an array copies it, so a long array is scanned in blocks.
    """

    def in_blocks(numbers: Column) -> Column:
        firsts = F.sequence(
            F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(SCAN_BLOCK)
        )
        return F.transform(firsts, lambda first: F.slice(numbers, first, SCAN_BLOCK))

    def over_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), combine)
        )
        starts = F.slice(_scan_short(totals, F.lit(0), combine), 1, F.size(blocks))
        scanned = F.zip_with(
            blocks,
            starts,
            lambda block, start: F.slice(
                _scan_short(block, start, combine), 2, SCAN_BLOCK
            ),
        )
        return F.concat(F.array(F.lit(0)), F.flatten(scanned))

    return let(let(values, in_blocks), over_blocks)


def find_spans(text: Column, pattern: str) -> Column:
    """The leftmost matches that do not overlap, as structs of ``start``, ``end`` and ``value``.

    The pattern must not match the empty text.
    """

    def located(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        steps = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = F.slice(
            _scan(steps, lambda total, step: total + step), 2, F.size(values)
        )
        spans = F.zip_with(
            values,
            ends,
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), located)


def slice_span(characters: Column, start: Column, end: Column) -> Column:
    """A span of a text that is given as ``split(text, "")``, where no search for it is needed."""
    return F.array_join(
        F.slice(characters, start + 1, F.greatest(end - start, F.lit(0))), ""
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Put each span's ``replacement`` in the place of its ``start`` to ``end``.

    Spans may come in any order. Where they overlap, all that they cover is replaced.
    """

    def rebuilt(characters: Column, ordered: Column) -> Column:
        covered = _scan(ordered["end"], lambda one, other: F.greatest(one, other))
        pieces = F.zip_with(
            covered,
            ordered,
            lambda done, span: F.concat_ws(
                "",
                slice_span(
                    characters, done, F.coalesce(span["start"], F.size(characters))
                ),
                span["replacement"],
            ),
        )
        return F.array_join(pieces, "")

    def essentials(span: Column) -> Column:
        return F.struct(
            *(span[name].alias(name) for name in ("start", "end", "replacement"))
        )

    replaced = let(
        F.sort_array(F.transform(spans, essentials)),
        lambda ordered: let(
            F.split(text, ""), lambda characters: rebuilt(characters, ordered)
        ),
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)
