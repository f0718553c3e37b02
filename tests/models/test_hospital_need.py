"""Tests for the hospital need classifier on held-out cases."""

import random

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from casetide.models import hospital_need
from casetide.plans.inputs import read_clean_cases
from casetide.plans.models.jobs import hospital_need_classifier
from tests.builders import format_report_date, day, raw_case, write_data_folder
from tests.support import assert_rows, run_named_query


def area_under_curve(scores, is_positive):
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    return (scores.rank()[is_positive].mean() - (n_positive + 1) / 2) / n_negative


def test_held_out_risk_meets_age_baseline_auc_and_is_calibrated(spark, large_dir):
    cases = run_named_query("deduplicate_cases", large_dir).to_pandas()
    is_scored = (cases.fecha_reporte >= hospital_need.FIRST_SCORED_DAY) & (
        cases.ubicacion != "N/A"
    )
    result = hospital_need_classifier(spark, large_dir).toArrow().to_pandas()
    scored = result.merge(cases[is_scored], validate="one_to_one")

    assert len(scored) == len(result) == is_scored.sum()
    assert (scored.needed_care == (scored.ubicacion != "Casa")).all()
    age_baseline_auc = area_under_curve(scored.edad_anios, scored.needed_care)
    assert area_under_curve(scored.risk, scored.needed_care) >= age_baseline_auc
    assert abs(scored.risk.mean() - scored.needed_care.mean()) < 0.03


def test_saved_model_scores_edge_cases_without_label_leakage(spark, tmp_path):
    rng = random.Random(10)
    training_cases = [
        raw_case(
            id_de_caso=str(index),
            edad=age,
            ubicacion="Hospital" if age > 60 else "Casa",
        )
        for index, age in enumerate(rng.choices(range(100), k=300))
    ]
    held_out_cases = [
        raw_case(
            id_de_caso=f"age {age}",
            edad=age,
            fecha_reporte_web=format_report_date(day(400)),
        )
        | {"sexo": None, "fuente_tipo_contagio": None}
        for age in (20, 90, -1, 999)
    ]
    data_dir = write_data_folder(tmp_path, raw_cases=[*training_cases, *held_out_cases])
    scored = hospital_need_classifier(spark, data_dir, str(tmp_path)).drop(
        "needed_care"
    )
    risks = dict(scored.collect())
    assert len(risks) == 4 and all(0 <= risk <= 1 for risk in risks.values())
    assert risks["age 20"] < 0.1 < 0.9 < risks["age 90"]

    relabelled = (
        hospital_need.build_care_examples(read_clean_cases(spark, data_dir))
        .where(F.col("id_de_caso").isin(*risks))
        .withColumn("needed_care", F.lit(True))
    )
    model = PipelineModel.load(str(tmp_path / "care_model"))
    rescored = hospital_need.score_care_need(model, relabelled).drop("needed_care")
    assert_rows(rescored, list(risks.items()))
