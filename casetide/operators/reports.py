"""Standard count reports on clean cases. All counts are row counts and include duplicates.

Counts are partially aggregated within each task before the shuffle, so data skew toward one
department adds no extra cost.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetide.workspace import materialize

TOP_DEPARTMENTS = 15

# Maps each saved report to its grouping columns.
REPORT_KEYS = {
    "cases_by_dept": ("departamento",),
    "cases_by_sex": ("sexo",),
    "cases_by_status": ("recuperado",),
    "cases_by_contagion": ("tipo_contagio",),
    "cases_by_month": ("anio", "mes"),
}


def count_desc_order(key: str) -> list[Column]:
    """Return a descending count sort order, with ``key`` as a deterministic tie-breaker."""
    return [F.desc("count"), F.asc_nulls_last(key)]


def order_by_count(counts: DataFrame, key: str) -> DataFrame:
    """Sort a report by descending count."""
    return counts.orderBy(*count_desc_order(key))


def order_by_month(counts: DataFrame) -> DataFrame:
    """Sort a monthly report chronologically."""
    return counts.orderBy("anio", "mes")


def with_row_number(report: DataFrame, key: str) -> DataFrame:
    """Add ``row_no`` to a report of bounded size, such as a top-N list or standard label counts."""
    return report.withColumn(
        "row_no", F.row_number().over(Window.orderBy(*count_desc_order(key)))
    )


def with_report_month(cases: DataFrame) -> DataFrame:
    """Add ``anio`` and ``mes``, the year and month of the report date."""
    return cases.withColumns(
        {"anio": F.year("fecha_reporte"), "mes": F.month("fecha_reporte")}
    )


def total_cases(cases: DataFrame) -> DataFrame:
    """Return a single row with the total case count."""
    return cases.agg(F.count("*").alias("total_cases"))


def mean_age(cases: DataFrame) -> DataFrame:
    """Return a single row with the mean age in years, which is null when there are no cases."""
    return cases.agg(F.avg("edad_anios").alias("mean_age"))


def cases_by(cases: DataFrame, key: str) -> DataFrame:
    """Count cases by ``key``, sorted by descending count."""
    return order_by_count(cases.groupBy(key).count(), key)


def cases_by_month(cases: DataFrame) -> DataFrame:
    """Count cases by report month, in chronological order. Months without cases are omitted."""
    return order_by_month(with_report_month(cases).groupBy("anio", "mes").count())


def top_departments(cases: DataFrame, limit: int = TOP_DEPARTMENTS) -> DataFrame:
    """Return the departments with the most cases, numbered from 1."""
    return with_row_number(cases_by(cases, "departamento").limit(limit), "departamento")


@dataclass(frozen=True)
class CaseReports:
    """The five sorted count reports, keyed by name, and the two summary metrics."""

    tables: dict[str, DataFrame]
    total_cases: int
    mean_age: float | None


def case_reports(cases: DataFrame) -> CaseReports:
    """Compute all five reports, the total and the mean age in one pass over the cases.

    Null keys allowed by the cleaning rules form their own group. The mean excludes null ages.
    """
    group_cols = [name for keys in REPORT_KEYS.values() for name in keys]
    pre_aggregated = (
        with_report_month(cases)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("count"),
            F.count("edad_anios").alias("with_age"),
            F.sum("edad_anios").alias("years"),
        )
    )
    totals = materialize(
        pre_aggregated.groupingSets([*REPORT_KEYS.values(), ()], *group_cols).agg(
            F.sum("count").alias("count"),
            F.try_divide(F.sum("years"), F.sum("with_age")).alias("mean_age"),
            F.grouping_id().alias("rolled_up"),
        )
    )

    def select_grouping_set(keys: tuple[str, ...]) -> DataFrame:
        bitmask = "".join("0" if name in keys else "1" for name in group_cols)
        return totals.filter(F.col("rolled_up") == int(bitmask, 2))

    def build_report(name: str) -> DataFrame:
        keys = REPORT_KEYS[name]
        counts = select_grouping_set(keys).select(*keys, "count")
        if name == "cases_by_month":
            return order_by_month(counts)
        ordered = order_by_count(counts, *keys)
        return ordered.limit(TOP_DEPARTMENTS) if name == "cases_by_dept" else ordered

    grand_total = select_grouping_set(()).first()
    return CaseReports(
        tables={name: build_report(name) for name in REPORT_KEYS},
        total_cases=grand_total["count"] if grand_total else 0,
        mean_age=grand_total["mean_age"] if grand_total else None,
    )
