"""Predicting who will need more than home care, from what is known when a case is reported."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide.functions.cases import has_plausible_age, is_imported, is_minority
from casetide.functions.columns import indicator
from casetide.operators.revisions import latest_cases
from casetide.schemas import CASE_ID
from casetide.workspace import materialize

FIRST_SCORED_DAY = date(2022, 1, 1)

_FEATURE_SOURCES = (
    "edad_anios",
    "sexo",
    "cod_etnia",
    "tipo_contagio",
    "fecha_inicio_sintomas",
)


def _features() -> dict[str, Column]:
    decades = F.when(has_plausible_age(), (F.floor("edad_anios") - 45) / 10).otherwise(
        0.0
    )
    return {
        "age_decades": decades,
        "age_decades_squared": decades * decades,
        "age_unknown": indicator(~has_plausible_age()),
        "male": indicator(F.col("sexo") == "M"),
        "minority": indicator(is_minority()),
        "imported": indicator(is_imported()),
        "no_onset": indicator(F.col("fecha_inicio_sintomas").isNull()),
    }


def build_care_examples(clean: DataFrame) -> DataFrame:
    """One row per case whose place of care is known, with its features and ``needed_care``."""
    return (
        latest_cases(clean, ["fecha_reporte", "ubicacion", *_FEATURE_SOURCES])
        .filter(F.col("ubicacion") != "N/A")
        .select(
            CASE_ID,
            "fecha_reporte",
            (F.col("ubicacion") != "Casa").alias("needed_care"),
            *(feature.alias(name) for name, feature in _features().items()),
        )
    )


def fit_care_model(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression to `care_examples`.

    Cases with equal features are pooled into one weighted row, so the iterations of the fit read a
    few thousand rows at most. Half a case of each outcome is added as a prior, which keeps the
    model defined when there is little or nothing to learn from.
    """
    features = list(_features())
    pooled = examples.groupBy(
        *features, indicator(F.col("needed_care")).alias("label")
    ).count()
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        *(F.lit(0.0) for _ in features), F.col("id").cast("double"), F.lit(0.5)
    )
    stages = [
        VectorAssembler(inputCols=features, outputCol="features"),
        LogisticRegression(weightCol="count", regParam=1e-4, family="binomial"),
    ]
    return Pipeline(stages=stages).fit(materialize(pooled.union(prior)))


def save_model(model: PipelineModel, path: str) -> PipelineModel:
    """Overwrite the model at ``path`` and return it as stored.

    Score with the stored model. A fresh one still holds its training summary and, through that,
    the session, which cannot always be sent to the executors.
    """
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def score_care_need(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Each case's predicted ``risk`` of needing care, beside whether it did."""
    risk = vector_to_array("probability")[1].alias("risk")
    return model.transform(examples).select(CASE_ID, "needed_care", risk)
