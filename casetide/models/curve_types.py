"""Cluster municipalities by the shape of their epidemic curve."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetide.functions.dates import month_start
from casetide.operators.rates import municipal_counts
from casetide.workspace import materialize

MAX_ATTEMPTS = 20


def _build_monthly_profiles(
    clean: DataFrame, municipalities: DataFrame, min_cases: int
) -> DataFrame:
    """Return each registered municipality's total ``cases`` and monthly shares (``profile``)."""
    counts = municipal_counts(clean, month_start().alias("month"))
    months = counts.agg(F.sort_array(F.collect_set("month"))).scalar()
    by_month = F.map_from_entries(F.collect_list(F.struct("month", "cases")))
    profile = F.transform(
        "months",
        lambda month: F.coalesce(F.try_element_at("by_month", month), F.lit(0))
        / F.col("cases"),
    )
    return (
        counts.join(municipalities, "cod_municipio", "semi")
        .groupBy("cod_municipio")
        .agg(F.sum("cases").alias("cases"), by_month.alias("by_month"))
        .filter(F.col("cases") >= min_cases)
        .withColumn("months", months)
        .select("cod_municipio", "cases", profile.alias("profile"))
        .sortWithinPartitions("cod_municipio")
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Add a k-means ``cluster`` column, retrying in the rare case that a cluster is empty."""
    if num_clusters < 2:
        return profiles.withColumn("cluster", F.lit(0))
    profiles = profiles.withColumn("features", array_to_vector("profile"))
    kmeans = KMeans(predictionCol="cluster", k=num_clusters, tol=0.0, maxIter=300)
    for attempt in range(MAX_ATTEMPTS):
        model = kmeans.setSeed(seed + attempt).setInitSteps(2 + attempt).fit(profiles)
        if all(model.summary.clusterSizes):
            return model.transform(profiles)
    raise ArithmeticError(f"Found no split into {num_clusters} non-empty clusters.")


def municipality_curve_clusters(
    clean: DataFrame,
    municipalities: DataFrame,
    num_clusters: int = 5,
    min_cases: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Cluster municipalities with at least ``min_cases`` cases by their monthly profile.

    Clusters are numbered in order of their lowest municipality code. ``distance`` is the Euclidean
    distance to the assigned cluster's centroid.
    """
    profiles = materialize(_build_monthly_profiles(clean, municipalities, min_cases))
    num_distinct_profiles = profiles.select("profile").distinct().count()
    cluster_month_window = Window.partitionBy("cluster", "pos")
    return (
        _assign_clusters(profiles, min(num_clusters, num_distinct_profiles), seed)
        .select(
            "cod_municipio",
            "cases",
            "cluster",
            F.posexplode("profile").alias("pos", "share"),
        )
        .withColumns(
            {
                "offset": F.col("share") - F.avg("share").over(cluster_month_window),
                "first_code": F.min("cod_municipio").over(cluster_month_window),
            }
        )
        .groupBy("cod_municipio", "cases", "first_code")
        .agg(F.sqrt(F.sum(F.pow("offset", 2))).alias("distance"))
        .withColumn("cluster_no", F.dense_rank().over(Window.orderBy("first_code")))
        .select("cod_municipio", "cases", "cluster_no", "distance")
    )
