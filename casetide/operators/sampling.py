"""Case sampling, case-control matching and k-anonymization.

Rows are randomly ordered by a seeded hash of the case id, so samples are deterministic regardless
of partitioning or task retries.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetide.functions.cases import age_band, case_count, died, is_closed, is_recovered
from casetide.functions.dates import month_start
from casetide.operators.revisions import latest_cases
from casetide.operators.skew import join_lookup, with_position
from casetide.schemas import CASE_ID
from casetide.workspace import in_small_tasks, materialize

QUASI_IDENTIFIERS = ("departamento", "municipio", "report_month", "sexo", "age_band")

# Strata and groups larger than this are split into chunks that can run in separate tasks.
CASES_PER_CHUNK = 100_000


def _random_sort_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), CASE_ID)


def stratified_sample(
    clean: DataFrame, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to ``per_stratum`` cases per department and outcome, with sampling weights.

    Spark pushes window limits of up to 1000 below the shuffle, so no task has to receive an
    entire stratum.
    """
    stratum_keys = ["departamento", "recuperado"]
    cases = latest_cases(clean, stratum_keys)
    stratum_sizes = cases.groupBy(*stratum_keys).agg(
        F.count(CASE_ID).alias("stratum_cases")
    )
    rank = F.row_number().over(
        Window.partitionBy(*stratum_keys).orderBy(_random_sort_key(seed), CASE_ID)
    )
    stratum_size = F.col("stratum_cases")
    return (
        cases.select(*stratum_keys, rank.alias("draw_no"), CASE_ID)
        .filter(F.col("draw_no") <= per_stratum)
        .join(stratum_sizes, stratum_keys)
        .withColumn("weight", stratum_size / F.least(stratum_size, F.lit(per_stratum)))
    )


def matched_controls(
    clean: DataFrame, seed: int = 0, cases_per_piece: int = CASES_PER_CHUNK
) -> DataFrame:
    """Match each death to a recovered case of the same department, sex, age band and month.

    Deaths and recoveries are randomly ordered separately within each stratum and paired by row
    number. This matches without replacement and avoids a cross join of candidates.
    """
    columns = ["fecha_reporte", "departamento", "sexo", "recuperado", "edad_anios"]
    pair_cases = partial(_pair_by_position, seed=seed, cases_per_piece=cases_per_piece)
    return in_small_tasks(pair_cases, latest_cases(clean, columns))


def _pair_by_position(cases: DataFrame, seed: int, cases_per_piece: int) -> DataFrame:
    stratum_keys = ["departamento", "sexo", "age_band", "report_month"]
    closed_cases = materialize(
        cases.filter(is_closed())
        .withColumns({"age_band": age_band(), "report_month": month_start()})
        .select(CASE_ID, *stratum_keys, "recuperado")
    )
    stratum_sizes = (
        closed_cases.groupBy(*stratum_keys)
        .agg(
            F.count_if(died()).alias("stratum_deaths"),
            F.count_if(is_recovered()).alias("stratum_controls"),
        )
        .filter(F.col("stratum_deaths") > 0)
    )
    num_chunks = F.ceil(
        F.greatest("stratum_deaths", "stratum_controls") / cases_per_piece
    )
    ranked = with_position(
        join_lookup(closed_cases, stratum_sizes, stratum_keys, "inner"),
        "position",
        keys=[*stratum_keys, "recuperado"],
        order=[_random_sort_key(seed), CASE_ID],
        block=F.pmod(_random_sort_key(seed), num_chunks),
    )
    return (
        ranked.filter(F.col("position") <= F.col("stratum_deaths"))
        .groupBy(*stratum_keys, "position", "stratum_deaths", "stratum_controls")
        .agg(
            F.max(F.when(died(), F.col(CASE_ID))).alias(CASE_ID),
            F.max(F.when(is_recovered(), F.col(CASE_ID))).alias("control_id"),
        )
        .select(CASE_ID, "control_id", "stratum_deaths", "stratum_controls")
    )


def k_anonymous_groups(clean: DataFrame, smallest_group: int = 5) -> DataFrame:
    """Count cases by `QUASI_IDENTIFIERS` and outcome, generalizing locations for k-anonymity.

    Cases in groups smaller than ``smallest_group`` have their municipality set to null and are
    regrouped, then the same is done for department. Groups still too small are marked ``withheld``.
    """
    columns = [
        "fecha_reporte",
        "departamento",
        "municipio",
        "sexo",
        "recuperado",
        "edad_anios",
    ]
    return latest_cases(
        clean,
        columns,
        then=partial(_generalize_small_groups, smallest_group=smallest_group),
    )


def _generalize_small_groups(cases: DataFrame, smallest_group: int) -> DataFrame:
    """Null out the locations of small groups and flag those that remain too small.

    Locations are free text, so there can be as many groups to count and sort as ``cases``.
    """
    groups = (
        cases.withColumns({"report_month": month_start(), "age_band": age_band()})
        .groupBy(*QUASI_IDENTIFIERS, "recuperado")
        .agg(case_count())
    )
    is_too_small = (
        F.sum("cases").over(Window.partitionBy(*QUASI_IDENTIFIERS)) < smallest_group
    )
    for location_column in ("municipio", "departamento"):
        groups = groups.withColumn(
            location_column, F.when(~is_too_small, F.col(location_column))
        )
    return groups.withColumn("withheld", is_too_small)


def released_cases(groups: DataFrame) -> DataFrame:
    """Expand `k_anonymous_groups` to one row per case, excluding withheld groups.

    Large groups are split into chunks and repartitioned before exploding to avoid skew.
    """
    chunk_offsets = F.sequence(F.lit(0), F.col("cases") - 1, F.lit(CASES_PER_CHUNK))
    chunk_size = F.least(F.col("cases") - F.col("start"), F.lit(CASES_PER_CHUNK))
    return (
        groups.filter(~F.col("withheld"))
        .withColumn("start", F.explode(chunk_offsets))
        .repartition(groups.sparkSession.sparkContext.defaultParallelism)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), chunk_size)))
        .select(*QUASI_IDENTIFIERS, "recuperado")
    )
