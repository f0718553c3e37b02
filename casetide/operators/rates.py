"""Population-based incidence and mortality rates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetide.functions.cases import age_band, case_count, death_count
from casetide.functions.dates import week_start
from casetide.operators.calendars import DateRange
from casetide.workspace import materialize

RATE_BASE = 100_000


def rate_per_100k(count: Column, residents: Column) -> Column:
    """Return ``count`` per 100,000 residents, or null if ``residents`` is null or not positive."""
    return F.try_divide(count * float(RATE_BASE), F.when(residents > 0, residents))


def municipal_residents(census: DataFrame) -> DataFrame:
    """Sum ``residents`` per ``cod_municipio``."""
    return census.groupBy("cod_municipio").agg(F.sum("residents").alias("residents"))


def municipal_counts(cases: DataFrame, period: Column) -> DataFrame:
    """Materialize case counts per ``period`` and ``cod_municipio``, using the code as reported."""
    code = F.col("ciudad_municipio").alias("cod_municipio")
    return materialize(cases.groupBy(code, period).agg(case_count()))


def age_standardised_rates(
    cases: DataFrame, municipalities: DataFrame, census: DataFrame
) -> DataFrame:
    """Compute department incidence and mortality, directly standardised to the national population.

    A case is included only if the census has residents for its municipality, sex and age band.
    """
    counts = cases.groupBy(
        F.col("ciudad_municipio").alias("cod_municipio"),
        "sexo",
        age_band().alias("age_band"),
    ).agg(case_count(), death_count())
    population = census.filter(F.col("residents") > 0).join(
        municipalities.select("cod_municipio", "cod_departamento"), "cod_municipio"
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("residents", "cases", "deaths")]
    strata = (
        population.join(counts, ["cod_municipio", "sexo", "age_band"], "left")
        .fillna(0, ["cases", "deaths"])
        .groupBy("cod_departamento", "sexo", "age_band")
        .agg(*sum_exprs)
    )
    standard_pop = F.sum("residents").over(Window.partitionBy("sexo", "age_band"))
    weighted = strata.withColumn(
        "weight", standard_pop / population.agg(F.sum("residents")).scalar()
    )

    def standardised_rate(count_col: str) -> Column:
        return F.sum(
            F.col("weight") * rate_per_100k(F.col(count_col), F.col("residents"))
        )

    return weighted.groupBy("cod_departamento").agg(
        *sum_exprs,
        rate_per_100k(F.sum("cases"), F.sum("residents")).alias("crude_incidence"),
        standardised_rate("cases").alias("standard_incidence"),
        standardised_rate("deaths").alias("standard_mortality"),
    )


def weekly_municipal_incidence(
    cases: DataFrame, municipalities: DataFrame, census: DataFrame
) -> DataFrame:
    """Compute 7-day and 14-day incidence for every registered municipality and week."""
    counts = municipal_counts(cases, week_start().alias("week_start"))
    weekly_counts = DateRange.spanning(counts, "week_start").fill(
        counts, municipalities.select("cod_municipio"), "week_start", step_days=7
    )
    window = Window.partitionBy("cod_municipio").orderBy("week_start")
    cases_14d = F.col("cases") + F.lag("cases", default=0).over(window)
    return weekly_counts.join(
        municipal_residents(census), "cod_municipio", "left"
    ).withColumns(
        {
            "incidence_7d": rate_per_100k(F.col("cases"), F.col("residents")),
            "incidence_14d": rate_per_100k(cases_14d, F.col("residents")),
        }
    )
