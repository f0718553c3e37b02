"""Record linkage jobs for data without a shared join key."""

from pyspark.sql import DataFrame, SparkSession

from casetide.models.linkage import link_events_to_extracts
from casetide.operators import duplicates, places
from casetide.plans.inputs import (
    read_archived_events,
    read_clean_cases,
    read_raw_extracts,
    register,
)
from casetide.schemas import PLACE_FIELDS


def resolve_event_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match event place names to official codes, allowing for casing, accents and typos."""
    events_df = read_archived_events(spark, data_dir, PLACE_FIELDS)
    return places.resolve_places(events_df, register(spark, data_dir))


def cases_with_official_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map cleaned cases to official place codes and names so spelling variants group together."""
    return places.with_official_places(
        read_clean_cases(spark, data_dir), register(spark, data_dir)
    )


def duplicate_case_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster case IDs that likely refer to the same person."""
    return duplicates.duplicate_case_clusters(read_clean_cases(spark, data_dir))


def probabilistic_event_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link temporary case IDs in events to the IDs later assigned in the extracts."""
    events_df = read_archived_events(spark, data_dir)
    extracts_df = read_raw_extracts(spark, data_dir)
    return link_events_to_extracts(events_df, extracts_df, register(spark, data_dir))
