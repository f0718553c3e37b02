"""Brute-force reference implementations of the operators."""

import re
from collections import defaultdict

ENTITY_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def split_words(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def deduplicate_word_windows(
    rows: list[tuple], window_size: int
) -> dict[tuple, list[str]]:
    """Map each (id, text) to the words left after removing previously seen n-grams."""
    seen, result = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda r: (r[0] is None, r[0] or 0)
    ):
        words, removed = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            ngram = " ".join(words[start : start + window_size])
            if ngram in seen:
                removed.update(range(start, start + window_size))
            seen.add(ngram)
        result[doc_id, text] = [
            word for pos, word in enumerate(words) if pos not in removed
        ]
    return result


def get_shingles(text: str | None, shingle_size: int) -> set[str]:
    """Return ASCII-lowercased word shingles. A nonempty text with too few words is one shingle."""
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return {" ".join(words[start : start + shingle_size]) for start in starts}


def jaccard_components(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    """Return (id, shingle count, minimum id in its component) per row, using all-pairs Jaccard."""
    sets = [get_shingles(row[1], shingle_size) for row in rows]
    inverted_index = defaultdict(set)
    for i, shingles in enumerate(sets):
        for shingle in shingles:
            inverted_index[shingle].add(i)
    groups = [{i} for i in range(len(rows))]
    for i, shingles in enumerate(sets):
        for j in (
            set().union(*(inverted_index[shingle] for shingle in shingles)) - groups[i]
        ):
            if 100 * len(shingles & sets[j]) >= threshold_pct * len(shingles | sets[j]):
                for member in (merged := groups[i] | groups[j]):
                    groups[member] = merged
    return [
        (
            row[0],
            len(shingles),
            min({rows[member][0] for member in group} - {None}, default=None),
        )
        for row, shingles, group in zip(rows, sets, groups)
    ]


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text`` (full DP)."""
    prev_row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        row = [i]
        for j, char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
        prev_row = row
    return min(prev_row)


def entity_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each valid email, IP address, card and phone number."""

    def is_valid(kind: str, value: str) -> bool:
        digits = [
            int(character) for character in reversed(value) if character in "0123456789"
        ]
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
            return (
                13 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0
            )
        return kind == "email" or 9 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in ENTITY_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
