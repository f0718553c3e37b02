"""Entity resolution: detect case ids that refer to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetide.functions.columns import all_not_null, evaluate_once
from casetide.operators.components import connected_components
from casetide.operators.skew import join_lookup
from casetide.schemas import CASE_ID
from casetide.workspace import materialize

# Records that match on all of these columns are treated as the same person.
PERSON_SIGNATURE = (
    "ciudad_municipio",
    "sexo",
    "edad_anios",
    "fecha_inicio_sintomas",
    "fecha_notificacion",
    "fecha_diagnostico",
)


def _duplicate_candidates(cases: DataFrame) -> DataFrame:
    """Return the id and ``signature`` of records whose signature may occur more than once.

    Most signatures are unique. Counting by hash filters those out without shuffling any strings.
    """
    signature = F.when(
        all_not_null(CASE_ID, *PERSON_SIGNATURE), F.struct(*PERSON_SIGNATURE)
    )
    records = cases.select(CASE_ID, evaluate_once(signature).alias("signature"))
    hashed = records.filter(all_not_null("signature")).withColumn(
        "hash", F.xxhash64("signature")
    )
    duplicate_hashes = (
        hashed.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
    return join_lookup(hashed, duplicate_hashes, ["hash"], "semi").select(
        CASE_ID, "signature"
    )


def duplicate_case_clusters(cases: DataFrame) -> DataFrame:
    """Cluster the ids that share a `PERSON_SIGNATURE`, directly or transitively.

    Each id is linked only to the minimum id with its signature, which gives the same clusters as
    linking all pairs, with one edge per record. Each cluster is identified by its minimum id.
    """
    candidates = materialize(_duplicate_candidates(cases))
    min_ids = candidates.groupBy("signature").agg(F.min(CASE_ID).alias("smallest_id"))
    edges = join_lookup(candidates, min_ids, ["signature"], "inner").select(
        CASE_ID, "smallest_id"
    )
    members = connected_components(edges).toDF(CASE_ID, "cluster_id")
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    return join_lookup(members, cluster_sizes, ["cluster_id"], "inner").select(
        CASE_ID, "cluster_id", "cluster_size"
    )
