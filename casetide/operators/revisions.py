"""Case deduplication, upserts and change history across later extracts.

``clean`` is the cleaned published case list. ``extracts`` are cleaned rows from later CSV files,
with their export time, file id and line number. An id can occur any number of times in either, so
skew is handled with partial aggregation before the shuffle or with block-partitioned windows.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetide.functions.cases import died
from casetide.functions.columns import first_matching_condition_name
from casetide.functions.dates import month_start
from casetide.operators.skew import join_lookup, with_position, with_previous
from casetide.schemas import CASE_ID, CLEAN_COLUMNS, FILE_ORDER
from casetide.workspace import in_small_tasks, materialize

CASE_VALUES = tuple(name for name in CLEAN_COLUMNS if name != CASE_ID)
STATUS_LABELS = ("estado", "ubicacion", "recuperado")
LINES_PER_BLOCK = 100_000

# Extract lineage of each row in the current-case table. All null for rows from the published list.
LAST_UPDATE_COLUMNS = {
    "last_exported_at": "timestamp_ntz",
    "last_file_id": "bigint",
    "last_line_no": "bigint",
}
SNAPSHOT_SCHEMA = (
    "exported_at timestamp_ntz, anio int, mes int, cases bigint, deaths bigint, "
    "case_change bigint, death_change bigint"
)


def _drop_null_ids(cases: DataFrame) -> DataFrame:
    return cases.filter(F.col(CASE_ID).isNotNull())


def latest_cases(
    clean: DataFrame,
    columns: Sequence[str] = CASE_VALUES,
    then: Callable[[DataFrame], DataFrame] = lambda cases: cases,
) -> DataFrame:
    """Return ``columns`` from each case id's latest report, and its row count as ``entries``.

    Ties on report date are broken column by column, so the result is independent of input order.
    Columns after the last requested one cannot affect the result and are pruned before parsing
    and shuffling. Spark uses sort-based aggregation on both sides of the shuffle, so large inputs
    are deduplicated eagerly with `in_small_tasks`.

    ``then`` is an optional transform on the deduplicated rows. It runs with the same task sizing,
    and its output is materialized and returned instead.
    """
    sort_columns = CASE_VALUES[: max(map(CASE_VALUES.index, columns)) + 1]

    def select_latest(reports: DataFrame) -> DataFrame:
        return (
            reports.groupBy(CASE_ID)
            .agg(
                F.max(F.struct(*sort_columns)).alias("latest"),
                F.count("*").alias("entries"),
            )
            .select(CASE_ID, *(f"latest.{name}" for name in columns), "entries")
            .transform(then)
        )

    return in_small_tasks(
        select_latest, _drop_null_ids(clean).select(CASE_ID, *sort_columns)
    )


def deduplicate_cases(clean: DataFrame) -> DataFrame:
    """Deduplicate the clean table by case id and append the ``entries`` row count."""
    return latest_cases(clean).select(*CLEAN_COLUMNS, "entries")


def initial_case_table(clean: DataFrame) -> DataFrame:
    """Build the initial current-case table, before any extracts are merged."""
    return latest_cases(clean).select(
        *CLEAN_COLUMNS,
        F.lit("kept").alias("merge_result"),
        *(
            F.lit(None).cast(dtype).alias(name)
            for name, dtype in LAST_UPDATE_COLUMNS.items()
        ),
    )


def merge_changes(target: DataFrame, extracts: DataFrame) -> DataFrame:
    """Return one row per id to upsert from ``extracts`` into the ``target`` current-case table.

    An extract row replaces a target row only if it is later in file order than that row's last
    update, so merges are idempotent and order-independent. ``merge_result`` indicates whether the
    id was on the published list.
    """
    lineage = F.struct(*(F.col(name).alias(f"last_{name}") for name in FILE_ORDER))
    latest_updates = (
        _drop_null_ids(extracts)
        .groupBy(CASE_ID)
        .agg(F.max(F.struct(lineage.alias("origin"), *CASE_VALUES)).alias("newest"))
        .select(CASE_ID, "newest.*")
    )
    existing = target.select(
        CASE_ID,
        (F.col("merge_result") != "inserted").alias("was_listed"),
        F.struct(*LAST_UPDATE_COLUMNS).alias("applied"),
    )
    return (
        latest_updates.join(existing, CASE_ID, "left")
        .filter(F.col("applied").isNull() | (F.col("origin") > F.col("applied")))
        .withColumn(
            "merge_result", F.when(F.col("was_listed"), "updated").otherwise("inserted")
        )
        .select(*CLEAN_COLUMNS, "merge_result", "origin.*")
    )


def _line_block(lines_per_block: int) -> Column:
    return F.struct(
        "exported_at", "file_id", F.floor(F.col("line_no") / lines_per_block)
    )


def _version_history(
    originals: DataFrame,
    updates: DataFrame,
    columns: Sequence[str],
    lines_per_block: int,
) -> DataFrame:
    """Return all versions of the updated cases, with the previous ``columns`` in ``before``.

    Original rows have a null export time, so they sort before their updates. The ``columns`` go
    through the sort only as a struct, to avoid carrying a second copy of them.
    """
    versions = updates.unionByName(
        originals.select(CASE_ID, *columns), allowMissingColumns=True
    )
    return with_previous(
        versions.select(CASE_ID, *FILE_ORDER, F.struct(*columns).alias("version")),
        "before",
        F.col("version"),
        keys=[CASE_ID],
        order=FILE_ORDER,
        block=_line_block(lines_per_block),
    ).select(CASE_ID, *FILE_ORDER, "version.*", "before")


def _materialize_updates(extracts: DataFrame, columns: Sequence[str]) -> DataFrame:
    return materialize(_drop_null_ids(extracts).select(CASE_ID, *FILE_ORDER, *columns))


def status_history(
    clean: DataFrame, extracts: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Build an SCD Type 2 history of each case's severity, care location and outcome.

    ``valid_from`` is null for the state on the published list and ``valid_to`` for the current one.
    """
    listed = materialize(latest_cases(clean, STATUS_LABELS).drop("entries"))
    updates = _materialize_updates(extracts, STATUS_LABELS)
    updated_ids = updates.select(CASE_ID).distinct()
    originals = listed.join(updated_ids, CASE_ID, "semi")
    changes = materialize(
        _version_history(originals, updates, STATUS_LABELS, lines_per_block)
        .filter(~F.col("before").eqNullSafe(F.struct(*STATUS_LABELS)))
        .drop("before")
    )
    block = _line_block(lines_per_block)
    numbered = with_position(
        changes, "period_no", keys=[CASE_ID], order=FILE_ORDER, block=block
    )
    newest_first = [F.desc_nulls_last(name) for name in FILE_ORDER]
    periods = with_previous(
        numbered,
        "valid_to",
        F.col("exported_at"),
        keys=[CASE_ID],
        order=newest_first,
        block=block,
    )
    unchanged = listed.join(updated_ids, CASE_ID, "anti")
    return periods.unionByName(unchanged, allowMissingColumns=True).select(
        CASE_ID,
        F.coalesce("period_no", F.lit(1)).cast("int").alias("period_no"),
        *STATUS_LABELS,
        F.col("exported_at").alias("valid_from"),
        "valid_to",
    )


def field_changes(
    clean: DataFrame, extracts: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Count filled, cleared and altered values in existing cases, per file and column.

    If the updated ids are too large to broadcast, the semi join sorts the whole case list. It runs
    as a separate step so that its tasks are sized by input rows rather than output rows.
    """
    updates = _materialize_updates(extracts, CASE_VALUES)
    updated_ids = materialize(updates.select(CASE_ID).distinct())
    filter_updated = partial(
        join_lookup, lookup=updated_ids, keys=[CASE_ID], how="semi"
    )
    affected_cases = in_small_tasks(filter_updated, clean.select(*CLEAN_COLUMNS))
    count_changes = partial(_count_column_changes, lines_per_block=lines_per_block)
    return in_small_tasks(count_changes, latest_cases(affected_cases), updates)


def _count_column_changes(
    originals: DataFrame, updates: DataFrame, lines_per_block: int
) -> DataFrame:
    versions = _version_history(originals, updates, CASE_VALUES, lines_per_block)

    def classify_change(name: str) -> Column:
        old, new = F.col("before")[name], F.col(name)
        return first_matching_condition_name(
            {
                "filled": old.isNull() & new.isNotNull(),
                "cleared": old.isNotNull() & new.isNull(),
                "altered": old != new,
            }
        ).alias(name)

    change_types = ("filled", "cleared", "altered")
    return (
        versions.filter(F.col("before").isNotNull())
        .select("file_id", *map(classify_change, CASE_VALUES))
        .unpivot("file_id", list(CASE_VALUES), "column_name", "change")
        .filter(F.col("change").isNotNull())
        .groupBy("file_id", "column_name")
        .agg(
            *(F.count_if(F.col("change") == kind).alias(kind) for kind in change_types)
        )
    )


def _monthly_changes(clean: DataFrame, extracts: DataFrame) -> DataFrame:
    """Compute monthly deltas per export. The published list has a null export time."""
    state = F.struct(month_start().alias("month"), died().cast("int").alias("died"))
    listed = latest_cases(clean, ["fecha_reporte", "recuperado"]).select(
        CASE_ID, state.alias("state")
    )
    # Keep one state per case and export, so the export count bounds each window partition below.
    exported = materialize(
        _drop_null_ids(extracts)
        .groupBy(CASE_ID, "exported_at")
        .agg(F.max_by(state, F.struct(*FILE_ORDER)).alias("state"))
    )
    return in_small_tasks(_net_monthly_deltas, listed, exported)


def _net_monthly_deltas(listed: DataFrame, exported: DataFrame) -> DataFrame:
    """Compute net deltas per export and month by adding new states and retracting previous ones."""
    previous_state = F.lag("state").over(
        Window.partitionBy(CASE_ID).orderBy("exported_at")
    )
    deltas = F.stack(F.lit(2), "state", F.lit(1), "replaced", F.lit(-1)).alias(
        "entry", "sign"
    )
    return (
        exported.unionByName(listed, allowMissingColumns=True)
        .withColumn("replaced", previous_state)
        .select("exported_at", deltas)
        .filter(F.col("entry").isNotNull())
        .groupBy("exported_at", F.col("entry.month").alias("month"))
        .agg(
            F.sum("sign").alias("case_change"),
            F.sum(F.col("sign") * F.col("entry.died")).alias("death_change"),
        )
    )


def monthly_editions(
    clean: DataFrame, extracts: DataFrame, exports: DataFrame
) -> DataFrame:
    """Return a snapshot of monthly cases and deaths as of each ``exported_at`` in ``exports``.

    Snapshots are computed incrementally: each update subtracts the case from its previous month
    and adds it to its current month, and the snapshots are cumulative sums of these deltas.
    """
    return _cumulative_snapshots(_monthly_changes(clean, extracts), exports)


def editions_after(
    snapshot: DataFrame, clean: DataFrame, extracts: DataFrame, exports: DataFrame
) -> DataFrame:
    """Return the `monthly_editions` after an existing ``snapshot`` of the same list and extracts.

    The snapshot's totals are the baseline, so only cases in later exports are shuffled.
    """
    is_later = F.col("exported_at") > snapshot.select(F.max("exported_at")).scalar()
    updated_ids = materialize(extracts.filter(is_later).select(CASE_ID).distinct())
    listed, updates = (
        join_lookup(df, updated_ids, [CASE_ID], "semi") for df in (clean, extracts)
    )
    baseline = snapshot.select(
        F.make_date("anio", "mes", F.lit(1)).alias("month"),
        F.col("cases").alias("case_change"),
        F.col("deaths").alias("death_change"),
    )
    deltas = _monthly_changes(listed, updates).filter(is_later)
    changes = deltas.unionByName(baseline, allowMissingColumns=True)
    return _cumulative_snapshots(changes, exports.filter(is_later))


def _cumulative_snapshots(changes: DataFrame, exports: DataFrame) -> DataFrame:
    """Sum monthly ``changes`` up to each export. Changes with a null export time sort first."""
    numbered_exports = materialize(
        exports.select("exported_at")
        .distinct()
        .withColumn("edition", F.row_number().over(Window.orderBy("exported_at")))
    )
    window = Window.partitionBy("month").orderBy("changed_in")
    totals = (
        changes.join(numbered_exports, "exported_at", "left")
        .withColumn("changed_in", F.coalesce("edition", F.lit(0)))
        .withColumns(
            {
                "cases": F.sum("case_change").over(window),
                "deaths": F.sum("death_change").over(window),
                "until": F.lead(
                    "changed_in", default=numbered_exports.count() + 1
                ).over(window)
                - 1,
            }
        )
        .drop("exported_at")
    )
    is_change = F.col("edition") == F.col("changed_in")
    return (
        totals.withColumn("edition", F.explode(F.sequence("changed_in", "until")))
        .join(numbered_exports, "edition")
        .select(
            "exported_at",
            F.year("month").alias("anio"),
            F.month("month").alias("mes"),
            "cases",
            "deaths",
            F.when(is_change, F.col("case_change")).otherwise(0).alias("case_change"),
            F.when(is_change, F.col("death_change")).otherwise(0).alias("death_change"),
        )
        .filter((F.col("cases") > 0) | (F.col("case_change") < 0))
    )
