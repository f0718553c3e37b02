"""Spatial analysis: hot spots, outbreak clusters and transmission routes from imported cases."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetide.functions.cases import case_count, is_imported
from casetide.functions.columns import all_not_null, evaluate_once
from casetide.functions.dates import month_start, week_start
from casetide.operators.components import connected_components
from casetide.operators.rates import (
    municipal_counts,
    municipal_residents,
    rate_per_100k,
)
from casetide.operators.skew import join_lookup
from casetide.schemas import CASE_ID
from casetide.sources.tables import write_table
from casetide.workspace import materialize, new_folder

MUNICIPALITY_CODE = "ciudad_municipio"
HOPS_PER_PASS = 3


def related_cases_after_import(clean: DataFrame, lookback_days: int = 14) -> DataFrame:
    """Link each contact case to its municipality's latest import in the prior ``lookback_days``.

    All cases with the same location and date share a candidate source, so it is computed once from
    daily imported case counts and joined as a lookup. This avoids a case-level self-join.
    """
    join_keys = ["departamento", "municipio", "fecha_reporte"]
    following_days = F.sequence(
        F.date_add("import_date", 1), F.date_add("import_date", lookback_days)
    )
    candidate_sources = (
        clean.filter(is_imported())
        .groupBy(
            "departamento", "municipio", F.col("fecha_reporte").alias("import_date")
        )
        .agg(case_count(), F.min(CASE_ID).alias("import_id"))
        .withColumn("fecha_reporte", F.explode(following_days))
        .groupBy(*join_keys)
        .agg(
            F.sum("cases").alias("candidates"),
            F.max("import_date").alias("import_date"),
            F.max_by("import_id", "import_date").alias("import_id"),
        )
    )
    contacts = clean.filter(F.col("tipo_contagio") == "Relacionado").select(
        CASE_ID, *join_keys
    )
    return (
        join_lookup(contacts, candidate_sources, join_keys)
        .fillna(0, ["candidates"])
        .select(CASE_ID, *join_keys, "candidates", "import_date", "import_id")
    )


def spatial_hot_spots(
    clean: DataFrame, census: DataFrame, borders: DataFrame
) -> DataFrame:
    """Compute the Getis-Ord Gi* score of monthly incidence for each populated municipality.

    This z-score measures how many standard deviations the municipality and its neighbours
    together lie above the mean of all municipalities.
    """
    counts = municipal_counts(clean, month_start().alias("report_month"))
    areas = municipal_residents(census).filter(F.col("residents") > 0)
    incidence = rate_per_100k(F.coalesce("cases", F.lit(0)), F.col("residents"))
    month_window = Window.partitionBy("report_month")
    rates = (
        areas.withColumn("months", counts.agg(F.collect_set("report_month")).scalar())
        .withColumn("report_month", F.explode("months"))
        .join(counts, ["cod_municipio", "report_month"], "left")
        .select(
            F.col("cod_municipio").alias("cod_vecino"),
            "report_month",
            incidence.alias("incidence"),
            F.count("*").over(month_window).alias("areas"),
            F.avg(incidence).over(month_window).alias("mean"),
            F.stddev_pop(incidence).over(month_window).alias("deviation"),
        )
    )
    neighbourhoods = borders.union(
        areas.select("cod_municipio", "cod_municipio")
    ).distinct()
    is_self = F.col("cod_vecino") == F.col("cod_municipio")
    size = F.col("neighbourhood_size")
    num_areas = F.col("areas")
    std_error = F.col("deviation") * F.sqrt(
        F.try_divide(size * (num_areas - size), num_areas - 1)
    )
    return (
        neighbourhoods.join(rates, "cod_vecino")
        .groupBy("cod_municipio", "report_month", "areas", "mean", "deviation")
        .agg(
            F.max(F.when(is_self, F.col("incidence"))).alias("incidence"),
            F.count("*").cast("int").alias("neighbourhood_size"),
            F.sum("incidence").alias("nearby"),
        )
        .filter(all_not_null("incidence"))
        .withColumn(
            "hot_spot_z",
            F.try_divide(F.col("nearby") - size * F.col("mean"), std_error),
        )
        .drop("areas", "mean", "deviation", "nearby")
    )


def _neighbours(borders: DataFrame) -> DataFrame:
    """Return distinct (`MUNICIPALITY_CODE`, ``neighbour``) edges in both directions."""
    endpoints = ("cod_municipio", "cod_vecino")
    return borders.select(
        F.stack(F.lit(2), *endpoints, *endpoints[::-1]).alias(
            MUNICIPALITY_CODE, "neighbour"
        )
    ).distinct()


def _cell_id(week: Column | str, code_column: str) -> Column:
    """Build a municipality-week id that sorts by week, then municipality code."""
    return F.concat_ws(" ", week, code_column)


def outbreak_clusters(
    clean: DataFrame, borders: DataFrame, fewest_cases: int = 3, rise: float = 2.0
) -> DataFrame:
    """Cluster weekly spikes into outbreaks across adjacent municipalities and consecutive weeks.

    A spike is a municipality-week with at least ``fewest_cases`` cases and at least ``rise`` times
    the previous week's count. Each spike is returned with its outbreak's origin and totals.
    """
    prior_week_window = (
        Window.partitionBy(MUNICIPALITY_CODE)
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    spikes = materialize(
        clean.filter(all_not_null(MUNICIPALITY_CODE))
        .groupBy(MUNICIPALITY_CODE, week_start().alias("week_start"))
        .agg(case_count())
        .withColumn(
            "before", F.coalesce(F.sum("cases").over(prior_week_window), F.lit(0))
        )
        .filter(
            (F.col("cases") >= fewest_cases)
            & (F.col("cases") >= rise * F.col("before"))
        )
        .select(
            MUNICIPALITY_CODE,
            "week_start",
            "cases",
            _cell_id("week_start", MUNICIPALITY_CODE).alias("node"),
        )
    )
    next_week = F.date_add("week_start", 7)
    adjacent_cells = F.explode(
        F.array(_cell_id("week_start", "neighbour"), _cell_id(next_week, "neighbour"))
    )
    edges = (
        spikes.join(_neighbours(borders), MUNICIPALITY_CODE)
        .select("node", adjacent_cells.alias("other"))
        .union(spikes.select("node", _cell_id(next_week, MUNICIPALITY_CODE)))
        .join(spikes.select(F.col("node").alias("other")), "other", "semi")
    )
    cells = spikes.join(connected_components(edges), "node", "left").withColumn(
        "outbreak", F.coalesce("component", "node")
    )
    outbreaks = cells.groupBy("outbreak").agg(
        F.min("week_start").alias("origin_week"),
        F.min_by(MUNICIPALITY_CODE, "node").alias("origin_code"),
        F.count("*").alias("outbreak_cells"),
        F.sum("cases").alias("outbreak_cases"),
    )
    return cells.join(outbreaks, "outbreak").drop("outbreak", "node", "component")


def _route(reached_on: Column, via: Column | None = None) -> Column:
    """Build a route struct for a direct import, or by extending the neighbour's route ``via``.

    Routes sort by date, then municipality code, which determines the preferred neighbour.
    """
    if via is None:
        source = F.lit(None).cast("string")
        entry_code = F.col(MUNICIPALITY_CODE)
        hops = F.lit(0)
    else:
        source = via[MUNICIPALITY_CODE]
        entry_code = via["entry_code"]
        hops = via["hops"] + 1
    route = F.struct(
        reached_on.alias("reached_on"),
        MUNICIPALITY_CODE,
        source.alias("reached_from"),
        entry_code.alias("entry_code"),
        hops.alias("hops"),
    )
    return F.when(reached_on.isNotNull(), route)


def _init_route_state(clean: DataFrame, borders: DataFrame) -> DataFrame:
    """Return each municipality's static attributes (``facts``) and direct ``route``, if any.

    The size of ``facts`` is bounded by the date range and neighbour count, not by case volume.
    """
    neighbours = (
        _neighbours(borders)
        .groupBy(MUNICIPALITY_CODE)
        .agg(F.collect_list("neighbour").alias("beyond"))
    )
    direct_route = _route(F.col("imported_on"))
    return (
        clean.filter(all_not_null(MUNICIPALITY_CODE))
        .groupBy(MUNICIPALITY_CODE, "fecha_reporte")
        .agg(F.bool_or(is_imported()).alias("has_import"))
        .groupBy(MUNICIPALITY_CODE)
        .agg(
            F.collect_list("fecha_reporte").alias("case_days"),
            F.min(F.when(F.col("has_import"), F.col("fecha_reporte"))).alias(
                "imported_on"
            ),
        )
        .join(neighbours, MUNICIPALITY_CODE, "left")
        .select(
            MUNICIPALITY_CODE,
            F.struct("case_days", "beyond", direct_route.alias("direct")).alias(
                "facts"
            ),
            direct_route.alias("route"),
        )
    )


def _propagate_routes(state: DataFrame) -> DataFrame:
    """Run one message-passing step: send routes to neighbours and keep the best per municipality.

    Each municipality also sends its ``facts`` to itself in the same shuffle, avoiding a join.
    """
    receivers = F.array_prepend(
        F.coalesce("facts.beyond", F.array()), F.col(MUNICIPALITY_CODE)
    )
    is_self = F.col("pos") == 0
    via = F.col("via")
    next_case_date = F.array_min(
        F.filter("own.facts.case_days", lambda day: day > via["reached_on"])
    )
    best_route = F.least("own.facts.direct", _route(F.col("next_case"), via))
    return (
        state.select(
            "facts", "route", F.posexplode(receivers).alias("pos", MUNICIPALITY_CODE)
        )
        .groupBy(MUNICIPALITY_CODE)
        .agg(
            F.first(
                F.when(is_self, F.struct("facts", "route")), ignorenulls=True
            ).alias("own"),
            F.min(F.when(~is_self, F.col("route"))).alias("via"),
        )
        .filter(all_not_null("own"))
        .withColumn("next_case", evaluate_once(next_case_date))
        .select(
            MUNICIPALITY_CODE,
            "own.facts",
            best_route.alias("route"),
            F.col("own.route").alias("former"),
        )
    )


def spread_from_imports(clean: DataFrame, borders: DataFrame) -> DataFrame:
    """Find the earliest possible transmission route from an imported case to each municipality.

    Infection spreads to a municipality on its first case date after a neighbour was reached.
    Routes are propagated one hop at a time until they converge.
    """
    state = _init_route_state(clean, borders)
    while True:
        for _ in range(HOPS_PER_PASS):
            state = _propagate_routes(state)
        state = write_table(state, new_folder(clean.sparkSession, "routes"))
        if state.filter(~F.col("route").eqNullSafe(F.col("former"))).isEmpty():
            routes = state.filter(all_not_null("route")).select("route.*")
            return routes.select(
                MUNICIPALITY_CODE, "reached_on", "reached_from", "entry_code", "hops"
            )
