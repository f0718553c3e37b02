"""Link cases with a temporary id to their later entries using unsupervised record linkage.

Implements the Fellegi-Sunter (1969) model, fitted by expectation maximisation. Every field counts
as evidence, including the place and notification date. Missing values contribute no evidence.

A pair's comparison *pattern* records which fields agree and which differ. Records are blocked on
the agreeing fields of every pattern the model accepts, regardless of missing or mismatched fields.
Pairs are never enumerated: block sizes give each record's candidate count per pattern, and group
sizes give the agreement rate among non-matches. The cost is therefore linear in the number of
records, however many of them are similar.
"""

from collections import Counter
from collections.abc import Iterable
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetide.functions.columns import matching_condition_names, sum_where
from casetide.functions.text import normalize_name
from casetide.models.blocking import Blocking, PresenceCounts
from casetide.models.patterns import (
    FIELD_GROUPS,
    FIELDS,
    Pattern,
    as_set,
    has_field,
    field_subsets,
)
from casetide.operators.cleaning import standardize
from casetide.operators.places import resolve_places
from casetide.operators.skew import join_lookup
from casetide.rules import LENIENT_RULES
from casetide.schemas import ARRIVAL_ORDER, CASE_ID, FILE_ORDER, PLACE_FIELDS
from casetide.workspace import Store, materialize, scratch_tables

# New cases on the topic have a UUID until the case list assigns a permanent id.
TEMPORARY_ID = r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"

# The initial fit needs some mismatches to learn from. The model then decides how far to search.
_INITIAL_FIT_MISMATCHES = 2
_EM_ITERATIONS = 200


def _is_field_subset(subset_col: str, superset_col: str) -> Column:
    return F.col(subset_col).bitwiseAND(F.col(superset_col)) == F.col(subset_col)


def _explode_field_sets(field_masks: Iterable[int]) -> Column:
    return F.explode(F.lit(np.array(sorted(field_masks), dtype=np.int32)))


def _get_earliest_records(
    raw: DataFrame, order_cols: tuple[str, ...], is_event: bool
) -> DataFrame:
    """Return the earliest record per id, even if cleaning would drop it, nulling unknown labels."""
    fallbacks = {
        name: LENIENT_RULES.vocabularies[name].fallback
        for name in ("sexo", "tipo_contagio")
    }
    return (
        standardize(raw, LENIENT_RULES)
        .withColumns(
            {
                name: F.nullif(name, F.lit(unknown))
                for name, unknown in fallbacks.items()
            }
        )
        .groupBy(CASE_ID)
        .agg(F.min_by(F.struct(*FIELDS), F.struct(*order_cols)).alias("first"))
        .select(CASE_ID, F.lit(is_event).alias("is_event"), "first.*")
    )


def _standardize_places(records: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Map places to their registered names where resolvable, and normalise case and accents."""
    keyed = records.withColumn("written", F.struct("departamento", "municipio"))
    places = materialize(keyed.select("written", "written.*").distinct())
    places = places.toDF("written", *PLACE_FIELDS)
    names = zip(("nom_departamento", "nom_municipio"), PLACE_FIELDS, FIELD_GROUPS[0])
    place_lookup = (
        places.join(resolve_places(places, municipalities), list(PLACE_FIELDS), "left")
        .join(municipalities, "cod_municipio", "left")
        .select(
            "written",
            *(normalize_name(F.coalesce(a, b)).alias(name) for a, b, name in names),
        )
        .replace("", None)
    )
    return join_lookup(keyed.drop(*FIELD_GROUPS[0]), place_lookup, ["written"]).drop(
        "written"
    )


def _to_hashed_records(cases: DataFrame) -> DataFrame:
    """Deduplicate each side into rows of hashed fields with a ``record`` id and ``copies`` count.

    Duplicates tie with each other, so only records without duplicates can be linked.
    """
    present = sum(
        F.col(name).isNotNull().cast("int") * as_set([name]) for name in FIELDS
    )
    return (
        cases.groupBy("is_event", *FIELDS)
        .agg(F.count("*").alias("copies"), F.min(CASE_ID).alias(CASE_ID))
        .withColumns({"record": F.monotonically_increasing_id(), "present": present})
        .withColumns({name: F.xxhash64(F.lit(name), name) for name in FIELDS})
    )


def _assign_blocks(records: DataFrame, field_masks: Column) -> DataFrame:
    """Assign each record a ``block`` key for every field mask in which it has no missing values."""
    values = (F.when(has_field("fields", name), F.col(name)) for name in FIELDS)
    block = F.xxhash64("fields", *values).alias("block")
    return (
        records.withColumn("fields", field_masks)
        .filter(_is_field_subset("fields", "present"))
        .select("is_event", "present", "copies", "fields", block)
    )


def _count_agreeing_pairs(records: DataFrame, store: Store) -> Counter[tuple[int, int]]:
    """Count pairs for each (agreeing, compared) combination of subsets of a field group.

    A pair counts if it agrees on the first subset and has no missing values in the second.
    """
    field_masks = {
        mask for group in FIELD_GROUPS for mask in field_subsets(as_set(group))
    }
    sides = {"events": F.col("is_event"), "entries": ~F.col("is_event")}
    pair_counts = store(
        _assign_blocks(records, _explode_field_sets(field_masks))
        .groupBy("fields", "block", "present")
        .agg(*(sum_where(side, "copies").alias(name) for name, side in sides.items()))
        .withColumn("compared", _explode_field_sets(field_masks))
        .filter(
            _is_field_subset("fields", "compared")
            & _is_field_subset("compared", "present")
        )
        .groupBy("fields", "compared", "block")
        .agg((F.sum("events").cast("decimal(19)") * F.sum("entries")).alias("pairs"))
        .groupBy("fields", "compared")
        .agg(F.sum("pairs").alias("pairs"))
    ).collect()
    return Counter(
        {(fields, compared): int(pairs) for fields, compared, pairs in pair_counts}
    )


def _count_field_presence(records: DataFrame) -> PresenceCounts:
    """Count events and entries by their bitmask of non-null fields."""
    presence_counts = {True: {}, False: {}}
    for is_event, present, count in (
        records.groupBy("is_event", "present").sum("copies").collect()
    ):
        presence_counts[is_event][present] = count
    return presence_counts


def _find_mutual_matches(candidates: DataFrame) -> DataFrame:
    """Return the (``event``, ``entry``) pairs in which each is the other's only candidate."""
    record_id = F.col("record")
    candidate_id = F.col("partner")
    event = F.when(F.col("is_event"), record_id).otherwise(candidate_id).alias("event")
    entry = F.when(F.col("is_event"), candidate_id).otherwise(record_id).alias("entry")
    return (
        candidates.filter(F.col("partners") == 1)
        .groupBy(event, entry, "agreeing", "differing")
        .count()
        .filter(F.col("count") == 2)
        .drop("count")
    )


def estimate_match_weights(
    u_probs: dict[Pattern, float],
    candidate_counts: Counter[Pattern],
    total_pairs: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the match weight (in bits) and match probability of each pattern in ``u_probs``.

    Expectation maximisation jointly estimates the number of matches and each field's m-probability
    (of agreeing in a true match). Its inputs are each pattern's candidate count and u-probability
    (of occurring among non-matches).
    """
    field_masks = np.array(list(u_probs), int).reshape(-1, 2).T
    agrees, differs = ((field_masks[..., None] >> np.arange(len(FIELDS))) & 1).astype(
        float
    )
    pair_counts = np.array([candidate_counts[pattern] for pattern in u_probs])
    log_u_probs = np.log2(list(u_probs.values()))
    matches = pair_counts * 0.5 ** (1 + differs.sum(axis=1))
    for _ in range(_EM_ITERATIONS):
        m_probs = (matches @ agrees + 0.9) / (matches @ (agrees + differs) + 1)
        weights = (
            agrees @ np.log2(m_probs) + differs @ np.log2(1 - m_probs) - log_u_probs
        )
        odds = matches.sum() / (total_pairs + 1 - matches.sum()) * np.exp2(weights)
        probabilities = odds / (1 + odds)
        matches = pair_counts * probabilities
    return weights, probabilities


def _search_matches(
    records: DataFrame, min_probability: float, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return each record's best candidates, and each accepted pattern's weight and probability.

    The search starts with pairs that have no mismatches, plus those that agree on nearly as many
    fields as a typical pair can compare. It then alternates with model fitting until every accepted
    pattern has been searched. The number of fields bounds the number of patterns.
    """
    presence_counts = _count_field_presence(records)
    agreement_counts = _count_agreeing_pairs(records, store)
    overlap_counts = Counter()
    for (event_mask, num_events), (entry_mask, num_entries) in product(
        *(p.items() for p in presence_counts.values())
    ):
        overlap_counts[event_mask & entry_mask] += num_events * num_entries
    patterns = (
        Pattern(mask - diff, diff)
        for mask in overlap_counts
        for diff in field_subsets(mask)
    )
    # The counts are exact, so a pattern with zero u-probability does not occur in any pair.
    u_probs = {
        p: u_prob
        for p in sorted(patterns)
        if (u_prob := p.among_strangers(agreement_counts))
    }
    typical_overlap = max(
        sorted(overlap_counts), key=overlap_counts.get, default=0
    ).bit_count()
    pending = {
        p
        for p in u_probs
        if not p.differing
        or max(p.differing.bit_count(), typical_overlap - p.agreeing.bit_count())
        <= _INITIAL_FIT_MISMATCHES
    }
    blocking = Blocking(records, presence_counts, store)
    searched = set()
    candidate_counts = Counter()
    while True:
        searched |= pending
        # A record has at most one match, so counting second-best pairs would inflate mismatch rates.
        candidate_counts.update(blocking.unrivalled_pairs(pending))
        weights, probabilities = estimate_match_weights(
            u_probs, candidate_counts, float(agreement_counts[0, 0])
        )
        scores = zip(u_probs, weights.tolist(), probabilities.tolist())
        accepted = {
            pattern: score for pattern, *score in scores if score[1] >= min_probability
        }
        if not (pending := accepted.keys() - searched):
            break
    model = records.sparkSession.createDataFrame(
        [(*pattern, *score) for pattern, score in accepted.items()],
        "agreeing int, differing int, match_weight double, match_probability double",
    )
    candidates = blocking.best_partners(
        {pattern: score[0] for pattern, score in accepted.items()}
    )
    return candidates, F.broadcast(model)


def _build_links(
    records: DataFrame, candidates: DataFrame, model: DataFrame
) -> DataFrame:
    """Return the ids of unique mutual best matches, with their scores and field comparisons."""
    pattern_cols = list(Pattern._fields)
    running_count = F.sum("partners").over(
        Window.partitionBy("record").orderBy(F.desc("match_weight"))
    )
    ranked = candidates.join(model, pattern_cols).withColumn("as_good", running_count)
    events = records.filter(F.col("is_event")).select("record", CASE_ID)
    entries = records.filter(~F.col("is_event")).select("record", CASE_ID)

    def concat_field_names(conditions: Iterable[Column]) -> Column:
        return F.array_join(
            matching_condition_names(dict(zip(FIELDS, conditions))), ","
        )

    return (
        _find_mutual_matches(ranked.filter(F.col("as_good") == 1))
        .join(model, pattern_cols)
        .withColumn("compared", F.col("agreeing").bitwiseOR(F.col("differing")))
        .join(events.toDF("event", "temporary_id"), "event")
        .join(entries.toDF("entry", CASE_ID), "entry")
        .select(
            "temporary_id",
            CASE_ID,
            "match_weight",
            "match_probability",
            concat_field_names(has_field("differing", name) for name in FIELDS).alias(
                "differing_fields"
            ),
            concat_field_names(~has_field("compared", name) for name in FIELDS).alias(
                "missing_fields"
            ),
        )
    )


def link_events_to_extracts(
    events: DataFrame,
    extracts: DataFrame,
    municipalities: DataFrame,
    min_probability: float = 0.5,
) -> DataFrame:
    """Link each ``temporary_id`` in ``events`` to at most one case id in the raw ``extracts``.

    Any number of the nine fields may be wrong or missing on either side. A pair is linked if its
    pattern has a match probability of at least ``min_probability`` and neither record has another
    candidate with an equal or higher match weight.
    """
    is_temporary = F.col(CASE_ID).rlike(TEMPORARY_ID)
    first_events = _get_earliest_records(
        events.filter(is_temporary), ARRIVAL_ORDER, is_event=True
    )
    first_entries = _get_earliest_records(
        extracts.filter(~is_temporary), FILE_ORDER, is_event=False
    )
    with scratch_tables(events.sparkSession, "linkage") as store:
        cases = _standardize_places(
            store(first_events.union(first_entries)), municipalities
        )
        records = store(_to_hashed_records(cases))
        return materialize(
            store(
                _build_links(records, *_search_matches(records, min_probability, store))
            )
        )
