"""Impute missing symptom onset dates from a case's other dates."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetide.functions.cases import age_band
from casetide.functions.columns import first_matching_condition_name, map_lookup
from casetide.operators.revisions import latest_cases
from casetide.schemas import CASE_ID
from casetide.workspace import materialize

TEST_START_DATE = date(2022, 1, 1)
MAX_DELAY_DAYS = 60
ONSET_COLUMN = "fecha_inicio_sintomas"

# Reference date columns used to estimate onset, most informative first.
ANCHORS = (
    "fecha_notificacion",
    "fecha_diagnostico",
    "fecha_recuperado",
    "fecha_reporte",
)


def _fit_median_offsets(training: DataFrame) -> dict[str, Column]:
    """Return each anchor's median days since onset by age band, defaulting to the overall median."""
    medians = [
        F.percentile_approx(F.datediff(name, ONSET_COLUMN), 0.5).alias(name)
        for name in ANCHORS
    ]
    by_band = training.rollup("age_band").agg(*medians).collect()

    def lookup_offset(anchor: str) -> Column:
        band_medians = {
            row["age_band"]: row[anchor] for row in by_band if row[anchor] is not None
        }
        overall_median = F.lit(band_medians.pop(None, None)).cast("int")
        return F.coalesce(map_lookup(band_medians, F.col("age_band")), overall_median)

    return {anchor: lookup_offset(anchor) for anchor in ANCHORS}


def _valid_delay_or_null(delay: Column) -> Column:
    return F.when(delay.between(0, MAX_DELAY_DAYS), delay)


def impute_onset_dates(
    clean: DataFrame, test_start_date: date = TEST_START_DATE
) -> DataFrame:
    """Predict onset dates for cases missing one (``fill``) and for a holdout set (``test``).

    The median offset from onset to each of the `ANCHORS` is fitted on cases reported before
    ``test_start_date``. Onset is then estimated from the first anchor that gives a valid delay,
    which skips dates that are missing or off by a year.
    """
    cases = materialize(
        latest_cases(clean, [ONSET_COLUMN, *ANCHORS, "edad_anios"]).select(
            CASE_ID,
            ONSET_COLUMN,
            *ANCHORS,
            age_band().alias("age_band"),
            _valid_delay_or_null(F.datediff("fecha_reporte", ONSET_COLUMN)).alias(
                "known_delay"
            ),
        )
    )
    has_known_delay = F.col("known_delay").isNotNull()
    in_test_period = F.col("fecha_reporte") >= test_start_date
    delay_estimates = [
        _valid_delay_or_null(F.datediff("fecha_reporte", anchor) + offset)
        for anchor, offset in _fit_median_offsets(
            cases.filter(has_known_delay & ~in_test_period)
        ).items()
    ]
    role = first_matching_condition_name(
        {"fill": F.col(ONSET_COLUMN).isNull(), "test": has_known_delay & in_test_period}
    )
    return (
        cases.filter(role.isNotNull())
        .select(
            CASE_ID,
            role.alias("case_role"),
            "fecha_reporte",
            "known_delay",
            F.coalesce(*delay_estimates, F.lit(0)).alias("predicted_delay"),
        )
        .withColumn("imputed_onset", F.date_sub("fecha_reporte", "predicted_delay"))
    )
