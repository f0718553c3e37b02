"""Jobs that detect spatial case clusters and trace geographic spread."""

from pyspark.sql import DataFrame, SparkSession

from casetide.models import scan
from casetide.operators import spread
from casetide.plans.inputs import read_borders, read_census, read_clean_cases, register


def related_cases_after_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each contact case to the latest imported case in its municipality, for tracing."""
    return spread.related_cases_after_import(read_clean_cases(spark, data_dir))


def spatial_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each municipality and its neighbours against the national baseline, by month."""
    return spread.spatial_hot_spots(
        read_clean_cases(spark, data_dir),
        read_census(spark, data_dir),
        read_borders(spark, data_dir),
    )


def outbreak_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster weekly case spikes in adjacent municipalities into outbreaks."""
    return spread.outbreak_clusters(
        read_clean_cases(spark, data_dir), read_borders(spark, data_dir)
    )


def spread_from_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest-arrival path from an imported case to each municipality."""
    return spread.spread_from_imports(
        read_clean_cases(spark, data_dir), read_borders(spark, data_dir)
    )


def space_time_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan circular zones and time windows for significant excess cases relative to population."""
    return scan.space_time_clusters(
        read_clean_cases(spark, data_dir),
        register(spark, data_dir),
        read_census(spark, data_dir),
    )
