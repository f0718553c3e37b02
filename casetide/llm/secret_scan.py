"""Finding credentials in texts, and telling them from look-alikes, with SQL functions alone.

Loose patterns find the candidates. Most are harmless: checksums, identifiers, placeholders. A
random forest, trained on labelled findings, removes those. It looks at a candidate's length, its
transitions between kinds of characters, how much of it is dictionary words, the path of its
document and the words around it. The trained forest is written out as one SQL expression.
"""

import re
from collections.abc import Collection, Iterator
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide.llm.documents import attach, document_key, whole_text, unpack_with_text
from casetide.llm.spans import slice_span, find_spans, let, replace_spans
from casetide.workspace import materialize

DICTIONARY_WORDS = 3_000
SAMPLE_ROWS = 20_000
NUM_TREES = 20
TREE_DEPTH = 7
THRESHOLD = 0.5
CONTEXT_CHARS = 40

# Words that announce a credential, a harmless identifier, or a stand-in for a credential.
SECRET_WORDS = (
    "auth|bearer|credentials?|key|passphrase|passwd|password|pwd|secret|token"
)
IDENTIFIER_WORDS = (
    "build|checksum|commit|digest|etag|hash|id|md5|order|revision|sha[0-9]*|uuid"
)
PLACEHOLDER_WORDS = "changeme|dummy|example|fake|placeholder|redacted|sample|xxxx|your"
# Parts of paths where credentials are usually made up, and where they are usually real.
SAMPLE_PATHS = "docs?|examples?|fixtures?|lock|md|mocks?|samples?|spec|tests?|vendor"
CONFIG_PATHS = "conf|config|deploy|env|ini|prod|properties|secrets|settings|toml|ya?ml"
# The published beginnings of the keys that widely used services issue.
PROVIDER_PREFIXES = (
    "AKIA|ASIA|AIza|eyJ|gh[opsu]_|github_pat_|glpat-|hf_|npm_|sk[-_]|xox[abprs]-"
)

TOKEN = "[A-Za-z0-9+/_-]"
PRIVATE_KEY = (
    r"-{5}BEGIN [A-Z ]{0,20}PRIVATE KEY-{5}[A-Za-z0-9+/=\s]*+(?:-{5}END [A-Z ]++-{5})?"
)
SECRET_ASSIGNMENT = (
    r"(?<=[:=]|[:=][ \"']|[:=] [\"'])"
    rf"(?<=(?i:{SECRET_WORDS})[\"']? ?[:=] ?[\"']?)[^\s\"',;]{{6,}}+"
)
MIXED_CHAR_TOKEN = (
    rf"(?={TOKEN}{{16}})(?={TOKEN}*?(?:[0-9]|[a-z][A-Z])|{PROVIDER_PREFIXES})"
    rf"{TOKEN}++(?:\.{TOKEN}{{16,}}+)*+={{0,2}}"
)
CANDIDATE = f"(?<!{TOKEN})(?:{PRIVATE_KEY}|{SECRET_ASSIGNMENT}|{MIXED_CHAR_TOKEN})"
WORD_PART = "[A-Z]?[a-z]{3,}|[A-Z]{3,}(?![a-z])"
TRANSITION = (
    "[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])|[^A-Za-z0-9](?=[A-Za-z0-9])"
)


class SecretFilter(NamedTuple):
    """A trained forest: an SQL expression of the features for each tree, and its dictionary."""

    trees: list[str]
    dictionary: list[str]


def common_words(docs: DataFrame, most: int = DICTIONARY_WORDS) -> list[str]:
    """A dictionary: the ``most`` words that the most documents hold. Ties go by the alphabet."""
    words = F.array_distinct(
        F.regexp_extract_all(whole_text(), F.lit("[A-Za-z]{3,30}+"), 0)
    )
    counted = (
        docs.select(F.explode_outer(words).alias("word"))
        .groupBy(F.lower("word"))
        .count()
    )
    ranked = counted.toDF("word", "count").dropna().orderBy(F.desc("count"), "word")
    return [row.word for row in ranked.limit(most).collect()]


def secret_candidates(docs: DataFrame, path: Column | str = "source") -> DataFrame:
    """A row for each candidate: ``key``, ``path``, ``start``, ``end``, and its ``value`` with the
    text ``before`` and ``after`` it. With a column ``is_secret``, these are labelled findings.
    """
    text = F.col("text")

    def in_context(characters: Column, span: Column) -> Column:
        start, end = span["start"], span["end"]
        before = slice_span(
            characters, F.greatest(start - CONTEXT_CHARS, F.lit(0)), start
        )
        after = slice_span(characters, end, end + CONTEXT_CHARS)
        return span.withField("before", before).withField("after", after)

    def all_in_context(spans: Column) -> Column:
        placed = let(
            F.split(text, ""), lambda c: F.transform(spans, lambda s: in_context(c, s))
        )
        return F.when(F.size(spans) > 0, placed)

    path = (F.col(path) if isinstance(path, str) else path).cast("string").alias("path")
    found = let(find_spans(text, CANDIDATE), all_in_context)
    texts = docs.select(document_key(), path, whole_text().alias("text"))
    return texts.select("key", "path", F.inline(found))


def _features(dictionary: Collection[str]) -> list[Column]:
    value, before, after, path = map(whole_text, ("value", "before", "after", "path"))
    length = F.greatest(F.length(value), F.lit(1))
    known = ", ".join(
        f"'{word}'" for word in ["", *dictionary] if re.fullmatch("[a-z]*", word)
    )
    covered = F.expr(
        f"aggregate(regexp_extract_all(coalesce(value, ''), '{WORD_PART}', 0), 0, "
        f"(total, part) -> total + IF(lower(part) IN ({known}), length(part), 0))"
    )

    def share(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    def has_word(text: Column, words: str) -> Column:
        return text.rlike(f"(?i)(?<![a-z])(?:{words})(?![a-z])")

    features = {
        "length": length,
        "transitions": share(TRANSITION),
        "repeats": share(r"(.)(?=\1)"),
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "separators": share("[^A-Za-z0-9]"),
        "dictionary_coverage": covered / length,
        "has_issued_prefix": value.rlike(f"^(?:{PROVIDER_PREFIXES}|-----BEGIN)"),
        "is_stand_in": value.rlike(f"(?i){PLACEHOLDER_WORDS}|^[<$%{{]"),
        "in_sample_path": has_word(path, SAMPLE_PATHS),
        "in_settings_path": has_word(path, CONFIG_PATHS),
        "is_assigned": before.rlike("[:=] ?[\"']?$"),
        "follows_secret_word": before.rlike(
            rf"(?i)(?:{SECRET_WORDS})\W*(?:\w{{1,3}}\W+)?$"
        ),
        "follows_identifier_word": before.rlike(
            rf"(?i)(?<![a-z])(?:{IDENTIFIER_WORDS})\W*$"
        ),
        "near_stand_in_word": has_word(
            F.concat_ws(" ", before, after), PLACEHOLDER_WORDS
        ),
    }
    return [feature.cast("double").alias(name) for name, feature in features.items()]


def _tree_to_sql(lines: Iterator[str], names: list[str]) -> str:
    """The vote of the subtree whose description comes next."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return line.removeprefix("Predict: ") + "D"
    feature, limit = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    below = _tree_to_sql(lines, names)
    next(lines)
    return (
        f"IF({names[int(feature)]} <= {limit}D, {below}, {_tree_to_sql(lines, names)})"
    )


def fit_secret_filter(
    findings: DataFrame,
    dictionary: Collection[str],
    most_rows: int = SAMPLE_ROWS,
    seed: int = 0,
) -> SecretFilter:
    """Train on at most ``most_rows`` distinct findings, drawn by their hashes.

    ``findings`` has ``value``, ``before``, ``after``, ``path`` and the label ``is_secret``. Those
    with a null label are not used. Without any, the filter lets every candidate pass.
    """
    features = _features(dictionary)
    dictionary = list(dictionary)
    columns = ["value", "before", "after", "path", "is_secret"]
    labelled = findings.select(*columns).dropna(subset="is_secret").distinct()
    drawn = labelled.orderBy(F.xxhash64(F.lit(seed), *columns)).limit(most_rows)
    sample = materialize(
        drawn.select(*features, F.col("is_secret").cast("double").alias("label"))
    )
    if sample.isEmpty():
        return SecretFilter(["1D"], dictionary)
    names = sample.columns[:-1]
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(sample)
    forest = RandomForestClassifier(
        numTrees=NUM_TREES, maxDepth=TREE_DEPTH, seed=seed
    ).fit(vectors)
    described = (iter(tree.toDebugString.splitlines()[1:]) for tree in forest.trees)
    return SecretFilter([_tree_to_sql(lines, names) for lines in described], dictionary)


def score_findings(findings: DataFrame, model: SecretFilter) -> DataFrame:
    """Set ``probability``, the share of the trees that take each finding for a secret."""
    finding = F.struct("*").alias("finding")
    described = findings.drop("probability").select(
        finding, *_features(model.dictionary)
    )
    votes = sum(map(F.expr, model.trees))
    return described.select(
        "finding.*", (votes / len(model.trees)).alias("probability")
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretFilter,
    path: Column | str = "source",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Every candidate: ``doc_id``, ``start`` and ``end`` in code points, its ``probability``, and
    ``is_secret``. Values are left out, so that the report is no leak itself.

    A tie with ``threshold`` counts as a secret. Null and empty texts have no candidates, and a null
    path says nothing. Repeated rows repeat their findings. Long texts are searched whole, other
    columns are ignored, and an empty table gives an empty result.
    """
    is_secret = (F.col("probability") >= threshold).alias("is_secret")
    scored = score_findings(secret_candidates(docs, path), model)
    return scored.select("key.doc_id", "start", "end", "probability", is_secret)


def redact_secrets(
    docs: DataFrame,
    model: SecretFilter,
    path: Column | str = "source",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """All rows of ``docs``, with ``[secret]`` in place of each secret. A null text stays null."""
    scored = score_findings(secret_candidates(docs, path), model)
    span = F.struct("start", "end", F.lit("[secret]").alias("replacement"))
    spans = F.collect_set(F.when(F.col("probability") >= threshold, span)).alias(
        "spans"
    )
    rows = attach(docs, scored.groupBy("key").agg(spans), [document_key()], "left")
    return unpack_with_text(rows, replace_spans(F.col("row.text"), F.col("spans")))
