"""Incremental table updates. Each step is safe to interrupt at any point and rerun."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetide.operators.revisions import (
    SNAPSHOT_SCHEMA,
    editions_after,
    merge_changes,
    monthly_editions,
    initial_case_table,
)
from casetide.schemas import CASE_ID
from casetide.sources.versioned import VersionedTable
from casetide.workspace import materialize


def merge_extracts(clean: DataFrame, extracts: DataFrame, path: str) -> DataFrame:
    """Upsert cleaned ``extracts`` into the current-case table at ``path`` and return the table.

    If the table does not exist, it is initialized by deduplicating the case list ``clean``. The
    merge is atomic and writes only the cases affected by the extracts.
    """
    schema = initial_case_table(clean.limit(0)).schema.toDDL()
    table = VersionedTable(clean.sparkSession, path, schema, (CASE_ID,))
    if not table.exists():
        table.replace(initial_case_table(clean), version=0)
    table.merge(merge_changes(table.read(), extracts), table.next_version())
    return table.read()


def _find_base_snapshot(
    snapshots: DataFrame, expected: DataFrame, missing: DataFrame
) -> DataFrame:
    """Return the latest snapshot that precedes all ``missing`` ones and is unaffected by late data."""
    exported_at = F.col("exported_at")
    complete_snapshots = snapshots.join(
        expected, ["exported_at", "lines_so_far"], "semi"
    )
    candidates = complete_snapshots.filter(
        exported_at < missing.select(F.min(exported_at)).scalar()
    )
    return materialize(
        candidates.filter(exported_at == candidates.select(F.max(exported_at)).scalar())
    )


def add_missing_snapshots(
    clean: DataFrame, extracts: DataFrame, export_rows: DataFrame, path: str
) -> DataFrame:
    """Backfill missing `monthly_editions` snapshots into the table at ``path`` and return the table.

    ``export_rows`` holds the ``exported_at`` of every exported row, and ``clean`` must be the same
    case list on every run. Published snapshots are never rewritten. New ones are built
    incrementally from the latest snapshot. If late-arriving rows have made that snapshot stale,
    they are built from an earlier one or from the case list.
    """
    schema = f"{SNAPSHOT_SCHEMA}, lines_so_far bigint"
    keys = ("exported_at", "anio", "mes")
    table = VersionedTable(clean.sparkSession, path, schema, keys)
    running_count = (
        F.sum("count").over(Window.orderBy("exported_at")).alias("lines_so_far")
    )
    expected = materialize(
        export_rows.groupBy("exported_at").count().select("exported_at", running_count)
    )
    missing = materialize(expected.join(table.read(), "exported_at", "anti"))
    if not missing.isEmpty():
        base_snapshot = _find_base_snapshot(table.read(), expected, missing)
        if base_snapshot.isEmpty():
            snapshots = monthly_editions(clean, extracts, expected)
        else:
            snapshots = editions_after(base_snapshot, clean, extracts, expected)
        table.merge(snapshots.join(missing, "exported_at"), table.next_version())
    return table.read().drop("lines_so_far")
