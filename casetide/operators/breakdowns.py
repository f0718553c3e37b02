"""Breakdowns of clean cases by location, month, age, care setting and origin.

Each operator first aggregates the cases to counts per group, which Spark partially aggregates
before the shuffle. Windows, rollups and cubes then run on those counts, never on case-level rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetide.functions.cases import (
    age_band,
    case_count,
    death_count,
    is_closed,
    is_imported,
)
from casetide.functions.dates import month_start
from casetide.functions.text import zero_pad
from casetide.workspace import materialize

CUBE_DIMENSIONS = (
    "report_month",
    "departamento",
    "sexo",
    "recuperado",
    "tipo_contagio",
)

# Maps each output column to its standardised care location label.
CARE_LOCATIONS = {
    "casa": "Casa",
    "hospital": "Hospital",
    "uci": "UCI",
    "fallecido": "Fallecido",
    "not_stated": "N/A",
}


def _sum_columns(*names: str) -> list[Column]:
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names]


def geographic_rollup(clean: DataFrame) -> DataFrame:
    """Aggregate cases, deaths and mean age at municipality, department and country level.

    ``share_of_parent`` is an area's share of its parent area's cases. The country row is always
    present, even for empty input.
    """
    municipalities = materialize(
        clean.groupBy("departamento", "municipio").agg(
            case_count(), death_count(), F.sum("edad_anios").alias("years")
        )
    )
    totals = _sum_columns("cases", "deaths", "years")
    departments = municipalities.groupBy("departamento").agg(*totals)
    country = municipalities.agg(*totals)

    def build_level(
        level_name: str, areas: DataFrame, parent_cases: Column
    ) -> DataFrame:
        return areas.select(
            F.lit(level_name).alias("area_level"),
            *(key for key in ("departamento", "municipio") if key in areas.columns),
            "cases",
            "deaths",
            F.try_divide("years", "cases").alias("mean_age"),
            F.try_divide("cases", parent_cases).alias("share_of_parent"),
        )

    department_cases = F.sum("cases").over(Window.partitionBy("departamento"))
    country_cases = country.select("cases").scalar()
    return (
        build_level("municipality", municipalities, department_cases)
        .unionByName(
            build_level("department", departments, country_cases),
            allowMissingColumns=True,
        )
        .unionByName(
            build_level("country", country, F.lit(None)), allowMissingColumns=True
        )
    )


def dashboard_cube(clean: DataFrame) -> DataFrame:
    """Compute cases, exact distinct IDs and mean age for all 32 grouping sets of `CUBE_DIMENSIONS`.

    A null dimension means "all". A direct distinct count in the cube would shuffle every case 32
    times. IDs that appear in only one cell can be pre-counted and summed like any additive measure,
    so only the few IDs that span multiple cells need a distinct count.
    """
    counts_by_id = (
        clean.withColumn("report_month", month_start())
        .groupBy("id_de_caso", *CUBE_DIMENSIONS)
        .agg(case_count(), F.sum("edad_anios").alias("years"))
    )
    in_multiple_cells = F.count("*").over(Window.partitionBy("id_de_caso")) > 1
    counts = (
        counts_by_id.withColumn(
            "shared_id", F.when(in_multiple_cells, F.col("id_de_caso"))
        )
        .groupBy(*CUBE_DIMENSIONS, "shared_id")
        .agg(
            *_sum_columns("cases", "years"),
            (F.count("id_de_caso") - F.count("shared_id")).alias("own_ids"),
        )
    )
    return counts.cube(*CUBE_DIMENSIONS).agg(
        F.sum("cases").alias("cases"),
        (F.sum("own_ids") + F.count_distinct("shared_id")).alias("distinct_ids"),
        (F.sum("years") / F.sum("cases")).alias("mean_age"),
    )


def severity_by_care_place(clean: DataFrame) -> DataFrame:
    """Compute case counts by care location and the admitted share, per month and severity."""
    counts = clean.groupBy(month_start().alias("report_month"), "estado").agg(
        *(
            F.count_if(F.col("ubicacion") == label).alias(name)
            for name, label in CARE_LOCATIONS.items()
        )
    )
    admitted = F.col("hospital") + F.col("uci")
    return counts.withColumn(
        "admitted_share", F.try_divide(admitted, admitted + F.col("casa"))
    )


def top_municipalities(clean: DataFrame, limit: int = 3) -> DataFrame:
    """Return the top municipalities by cases per department and month, with prior-month rank."""
    counts = clean.groupBy(
        "departamento", "municipio", month_start().alias("report_month")
    ).agg(case_count())
    month_window = Window.partitionBy("departamento", "report_month")
    ranked = counts.repartition("departamento").withColumns(
        {
            "row_no": F.row_number().over(
                month_window.orderBy(F.desc("cases"), "municipio")
            ),
            "share": F.col("cases") / F.sum("cases").over(month_window),
        }
    )
    history_window = Window.partitionBy("departamento", "municipio").orderBy(
        "report_month"
    )
    is_consecutive = F.lag("report_month").over(history_window) == F.add_months(
        "report_month", -1
    )
    previous_rank = F.when(is_consecutive, F.lag("row_no").over(history_window)).alias(
        "previous_row_no"
    )
    return ranked.select(
        "departamento",
        "report_month",
        "row_no",
        "municipio",
        "cases",
        "share",
        previous_rank,
    ).filter(F.col("row_no") <= limit)


def _wilson_interval(
    successes: Column, trials: Column, z: float
) -> tuple[Column, Column]:
    centre = successes + z**2 / 2
    margin = z * F.sqrt(successes * (1 - F.try_divide(successes, trials)) + z**2 / 4)
    lower = F.when((successes == 0) & (trials > 0), 0.0).otherwise(centre - margin)
    return lower / (trials + z**2), (centre + margin) / (trials + z**2)


def fatality_by_age_and_sex(clean: DataFrame, z: float = 1.96) -> DataFrame:
    """Build the age-sex pyramid with the fatality rate of closed cases and its Wilson interval."""
    pyramid = clean.groupBy(age_band().alias("age_band"), "sexo").agg(
        case_count(), death_count(), F.count_if(is_closed()).alias("closed_cases")
    )
    lower, upper = _wilson_interval(F.col("deaths"), F.col("closed_cases"), z)
    # An unpartitioned window is safe here: there are at most nine age bands of three rows each.
    return pyramid.select(
        "age_band",
        "sexo",
        "cases",
        (F.col("cases") / F.sum("cases").over(Window.partitionBy())).alias("share"),
        "deaths",
        "closed_cases",
        F.try_divide("deaths", "closed_cases").alias("fatality"),
        lower.alias("fatality_low"),
        upper.alias("fatality_high"),
    )


def ethnic_group_mortality(clean: DataFrame) -> DataFrame:
    """Compute each ethnic group's mortality ratio, standardised by department, sex and age."""
    stratum_cols = ["departamento", "sexo", "age_band"]
    counts = (
        clean.filter(is_closed())
        .withColumn("age_band", age_band())
        .groupBy(*stratum_cols, "cod_etnia")
        .agg(case_count(), death_count())
    )
    stratum_window = Window.partitionBy(*stratum_cols)
    risk = F.sum("deaths").over(stratum_window) / F.sum("cases").over(stratum_window)
    return (
        counts.withColumn("expected_deaths", F.col("cases") * risk)
        .groupBy("cod_etnia")
        .agg(
            F.sum("cases").alias("closed_cases"),
            *_sum_columns("deaths", "expected_deaths"),
        )
        .withColumn("mortality_ratio", F.try_divide("deaths", "expected_deaths"))
    )


def imported_cases_by_country(clean: DataFrame) -> DataFrame:
    """Summarise imported case counts, report dates and departments by country of origin."""
    counts = (
        clean.filter(is_imported())
        .groupBy(
            zero_pad(F.col("pais_viajo_1_cod"), 3).alias("country_code"),
            F.col("pais_viajo_1_nom").alias("name"),
            "departamento",
        )
        .agg(
            case_count(),
            F.min("fecha_reporte").alias("first_report"),
            F.max("fecha_reporte").alias("last_report"),
        )
        .withColumn(
            "uses", F.sum("cases").over(Window.partitionBy("country_code", "name"))
        )
    )
    most_frequent_first = F.when(
        F.col("name").isNotNull(), F.struct(-F.col("uses"), "name")
    )
    earliest_first = F.struct("first_report", "departamento")
    return counts.groupBy("country_code").agg(
        F.min_by("name", most_frequent_first).alias("country_name"),
        F.sum("cases").alias("cases"),
        F.min("first_report").alias("first_report"),
        F.max("last_report").alias("last_report"),
        F.count_distinct("departamento").alias("departments"),
        F.min_by("departamento", earliest_first).alias("first_department"),
    )
