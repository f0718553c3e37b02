"""Jobs that fit models to cleaned cases. Predictive models are evaluated on a temporal holdout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.models import curve_types, death_risk, forecast, hospital_need, onset
from casetide.plans.inputs import read_clean_cases, register
from casetide.workspace import materialize, output_folder


def death_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate adjusted odds ratios of death for age, sex, ethnicity, imported status and time."""
    return death_risk.death_odds_ratios(read_clean_cases(spark, data_dir))


def hospital_need_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on pre-2022 cases to predict the need for more than home care; score later cases."""
    examples_df = materialize(
        hospital_need.build_care_examples(read_clean_cases(spark, data_dir))
    )
    is_train = F.col("fecha_reporte") < hospital_need.FIRST_SCORED_DAY
    fitted_model = hospital_need.fit_care_model(examples_df.filter(is_train))
    model = hospital_need.save_model(
        fitted_model, f"{output_folder(spark, output_dir)}/care_model"
    )
    return hospital_need.score_care_need(model, examples_df.filter(~is_train))


def impute_onset_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing onset dates and validate on cases from 2022 with a known onset date."""
    return onset.impute_onset_dates(read_clean_cases(spark, data_dir))


def municipality_curve_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group municipalities into five clusters by epidemic curve shape."""
    return curve_types.municipality_curve_clusters(
        read_clean_cases(spark, data_dir), register(spark, data_dir)
    )


def weekly_case_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast cases per department one week ahead, with a six-month rolling backtest."""
    return forecast.weekly_case_forecast(
        read_clean_cases(spark, data_dir), register(spark, data_dir)
    )
