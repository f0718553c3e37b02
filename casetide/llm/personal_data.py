"""Finding personal data, and the words that give it away, with SQL functions alone.

Addresses and numbers are found by their form. They are the protected *entities*. Masking them is
not enough where a word, such as a rare surname, occurs almost only beside one of them. Following
Sánchez and Batet (2016), a term *discloses* the share of an entity's information content that their
pointwise mutual information makes up, both estimated from the whole corpus:

    disclosure = log(P(entity | term) / P(entity)) / -log P(entity)

A term above the threshold is generalised to its first letters if those disclose little enough, and
is removed otherwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide.llm.documents import attach, whole_text, unpack_with_text
from casetide.llm.spans import find_spans, let, replace_spans
from casetide.operators.skew import join_lookup
from casetide.workspace import Store, materialize, scratch_tables

DISCLOSURE_THRESHOLD = 0.9
MIN_TEXTS = 1
STEM_LETTERS = 3
REDACTION_PLACEHOLDER = "[redacted]"

# Repetitions are possessive and start where a run starts, so that long runs take linear time.
LOCAL_PART = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL_PART})){LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must hold for a pattern to be worth trying.
PREFILTER_PATTERNS = {
    "email": "@",
    "ip": r"[0-9]\.[0-9]",
    "card": "[0-9]",
    "phone": r"\+[0-9]",
}
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# A run of letters, or else an address, which is matched only to be passed over.
TERM_OR_ADDRESS = r"(?<!\S)[^\s@]*+@\S*+|[\p{L}\p{M}]++"
SPANS_TYPE = "array<struct<kind: string, start: int, end: int, replacement: string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def weighted(digit: Column, place: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (1 + place % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    values = F.transform(F.split(F.reverse(digits), ""), weighted)
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^(?>{OCTET}\.){{3}}{OCTET}$")
    if kind == "card":
        return let(
            _digits(value), lambda d: F.length(d).between(13, 19) & _passes_luhn(d)
        )
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _find_valid_matches(text: Column, kind: str) -> Column:
    """The leftmost matches of a kind that do not overlap, without those that fail its test."""
    valid = F.filter(
        find_spans(text, PATTERNS[kind]), lambda span: _is_valid(kind, span["value"])
    )
    return F.when(text.rlike(PREFILTER_PATTERNS[kind]), valid).otherwise(F.array())


def _entity_spans(text: Column) -> Column:
    """The spans of all entities, by kind and then by start."""

    def of_kind(kind: str) -> Column:
        def labelled(span: Column) -> Column:
            return F.struct(F.lit(kind), span["start"], span["end"], F.lit(f"[{kind}]"))

        return F.transform(_find_valid_matches(text, kind), labelled).cast(SPANS_TYPE)

    return F.when(text.rlike("[0-9@]"), F.concat(*map(of_kind, PATTERNS))).otherwise(
        F.array()
    )


def _extract_entities(text: Column) -> Column:
    """The distinct entities of a text, whatever their case or grouping of digits."""

    def of_kind(kind: str) -> Column:
        plain = _digits if kind in ("card", "phone") else F.lower
        return F.transform(
            _find_valid_matches(text, kind), lambda span: plain(span["value"])
        )

    return F.array_distinct(F.concat(*map(of_kind, PATTERNS)))


def _extract_terms(text: Column) -> Column:
    """The distinct terms of a text, in lower case."""
    found = F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(TERM_OR_ADDRESS), 0)
    )
    return F.filter(found, lambda term: ~term.contains("@"))


def _digest() -> Column:
    return F.unhex(F.md5(whole_text())).alias("digest")


def _build_cohorts(holders: DataFrame, fewest_texts: int) -> DataFrame:
    """The texts of each entity that enough of them hold, and its number of ``entity_rows``.

    Entities that occur in just the same texts form one ``cohort``, so that a long list of
    addresses is not multiplied by its words.
    """
    held = holders.select("digest", "copies", F.explode("entities").alias("entity"))
    entities = held.groupBy("entity").agg(
        F.bit_xor(F.xxhash64("digest")).alias("cohort"),
        F.sum("copies").alias("entity_rows"),
        F.count("*").alias("texts"),
    )
    supported = entities.filter(F.col("texts") >= fewest_texts).drop("texts")
    return join_lookup(held, supported, ["entity"], "inner").drop("entity").distinct()


def _disclosure_risk(both: Column, term_rows: Column, n_rows: int) -> Column:
    """Null for an entity that is in every row, since it holds no information."""
    information = F.log(n_rows / F.col("entity_rows"))
    return F.try_divide(F.log(both / term_rows) + information, information)


def _find_disclosing_terms(
    docs: DataFrame,
    holders: DataFrame,
    threshold: float,
    fewest_texts: int,
    store: Store,
) -> DataFrame:
    """``digest``, ``term``, and whether its stem reveals an entity of that text too."""
    stem = F.substring("term", 1, STEM_LETTERS).alias("stem")
    terms = docs.select(F.explode_outer(_extract_terms(whole_text())).alias("term"))
    frequencies = store(terms.groupBy("term").agg(F.count("*").alias("term_rows")))
    n_rows = docs.count()

    members = holders.select("digest", "text").join(
        _build_cohorts(holders, fewest_texts), "digest"
    )
    beside = store(
        members.withColumn("term", F.explode_outer(_extract_terms(F.col("text")))).drop(
            "text"
        )
    )
    revealing = materialize(
        beside.groupBy("cohort", "entity_rows", "term")
        .agg(F.sum("copies").alias("both"), F.count("*").alias("texts"))
        .filter(F.col("texts") >= fewest_texts)
        .join(frequencies, "term")
        .filter(_disclosure_risk(F.col("both"), F.col("term_rows"), n_rows) > threshold)
        .select("cohort", "entity_rows", "term", stem)
    )
    # A stem is at least as common as its commonest term, which bounds what it can disclose.
    stems = frequencies.groupBy(stem).agg(F.max("term_rows").alias("stem_rows"))
    at_most = _disclosure_risk(
        F.least("entity_rows", "stem_rows"), F.col("stem_rows"), n_rows
    )
    stem_reveals = (at_most > threshold) | (F.col("stem") == F.col("term"))
    judged = revealing.join(stems, "stem").select(
        "cohort", "term", stem_reveals.alias("reveals")
    )
    return (
        join_lookup(beside, judged, ["cohort", "term"], "inner")
        .groupBy("digest", "term")
        .agg(F.max("reveals").alias("stem_reveals"))
    )


def _term_spans(docs: DataFrame, threshold: float, fewest_texts: int) -> DataFrame:
    """``digest`` and ``term_spans`` of the texts that hold a revealing term."""
    with scratch_tables(docs.sparkSession, "disclosure") as store:
        holders = store(
            docs.filter(F.col("text").rlike("[0-9@]"))
            .groupBy(_digest())
            .agg(F.first("text").alias("text"), F.count("*").alias("copies"))
            .withColumn("entities", _extract_entities(F.col("text")))
        )
        revealing = store(
            _find_disclosing_terms(docs, holders, threshold, fewest_texts, store)
        )
        occurrences = holders.join(revealing, "digest", "semi").select(
            "digest", F.inline_outer(find_spans(F.col("text"), TERM_OR_ADDRESS))
        )
        general = F.concat(F.substring("value", 1, STEM_LETTERS), F.lit("*"))
        replacement = F.when(F.col("stem_reveals"), REDACTION_PLACEHOLDER).otherwise(
            general
        )
        spans = F.collect_list(F.struct(F.lit("term"), "start", "end", replacement))
        return materialize(
            occurrences.withColumn("term", F.lower("value"))
            .join(revealing, ["digest", "term"])
            .groupBy("digest")
            .agg(F.sort_array(spans).cast(SPANS_TYPE).alias("term_spans"))
        )


def _with_spans(docs: DataFrame, threshold: float, fewest_texts: int) -> DataFrame:
    rows = attach(docs, _term_spans(docs, threshold, fewest_texts), [_digest()], "left")
    spans = F.concat(
        _entity_spans(whole_text("row.text")), F.coalesce("term_spans", F.array())
    )
    return rows.select("row", spans.alias("spans"))


def find_personal_data(
    docs: DataFrame,
    threshold: float = DISCLOSURE_THRESHOLD,
    fewest_texts: int = MIN_TEXTS,
) -> DataFrame:
    """Per row: ``doc_id``, its ``spans``, and the sanitised ``text``.

    A span has a ``kind``, its ``start`` and ``end`` in code points, and its ``replacement``. The
    kinds are, in this order: email, ip (parts up to 255), card (13 to 19 digits that pass Luhn's
    test), phone (9 to 15 digits after a plus) and term. Spans of different kinds may overlap.

    A term is marked in the texts that hold an entity of which it discloses more than ``threshold``;
    a tie is not marked. So by default even one text is enough to mark a word that occurs nowhere
    else. To rule out chance, require them to meet in ``fewest_texts`` different texts; copies and
    repeated rows count once there. Texts without an entity are never changed. A null text is empty,
    and a long one is searched whole. Other columns are ignored. An empty table stays empty.
    """
    text = replace_spans(whole_text("row.text"), F.col("spans")).alias("text")
    return _with_spans(docs, threshold, fewest_texts).select(
        "row.doc_id", "spans", text
    )


def sanitise(
    docs: DataFrame,
    threshold: float = DISCLOSURE_THRESHOLD,
    fewest_texts: int = MIN_TEXTS,
) -> DataFrame:
    """All rows of ``docs``, with the text of `find_personal_data`. A null text stays null."""
    rows = _with_spans(docs, threshold, fewest_texts)
    return unpack_with_text(rows, replace_spans(F.col("row.text"), F.col("spans")))
