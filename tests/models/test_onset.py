"""Tests for onset date imputation against the known onset dates of later, held-out cases."""

from casetide.models.onset import TEST_START_DATE, impute_onset_dates
from casetide.plans.inputs import read_clean_cases
from casetide.plans.sql import equivalent_sql
from tests.builders import make_clean_case, make_clean_df, day
from tests.support import assert_rows, connect_duckdb

LATER = 400


def make_case(case_id, report_day, **days_before):
    dates = {
        f"fecha_{name}": day(report_day - days) for name, days in days_before.items()
    }
    return make_clean_case(id_de_caso=case_id, fecha_reporte=day(report_day), **dates)


def test_held_out_mae_beats_median_baseline(spark, large_dir):
    [(median_delay,)] = (
        connect_duckdb(large_dir)
        .sql(equivalent_sql("deduplicate_cases"))
        .filter(f"fecha_reporte < DATE '{TEST_START_DATE}'")
        .select("fecha_reporte - fecha_inicio_sintomas AS delay")
        .aggregate("median(delay) FILTER (delay BETWEEN 0 AND 60)")
        .fetchall()
    )
    result = (
        impute_onset_dates(read_clean_cases(spark, large_dir)).toArrow().to_pandas()
    )
    held_out = result[result.case_role == "test"]
    assert len(held_out) > 10_000 and result.predicted_delay.between(0, 60).all()
    mae = (held_out.predicted_delay - held_out.known_delay).abs().mean()
    assert mae <= 0.75 * (median_delay - held_out.known_delay).abs().mean()


def test_onset_is_imputed_from_first_plausible_date(spark):
    training_cases = [
        make_case(str(n), 10, inicio_sintomas=9, notificacion=7, diagnostico=4)
        for n in (1, 2)
    ]
    other_cases = [
        make_case("notified", 10, notificacion=20),
        make_case("notified a year off", 10, notificacion=370, diagnostico=1),
        make_case("no dates", LATER),
        *(
            make_case(f"known {n}", LATER, inicio_sintomas=n, notificacion=1)
            for n in (0, 59, 60)
        ),
        make_case("too long ago", LATER, inicio_sintomas=61),
        make_case("after the report", LATER, inicio_sintomas=-1),
        make_case(None, LATER),
    ]
    assert_rows(
        impute_onset_dates(make_clean_df(spark, [*training_cases, *other_cases])),
        [
            ("notified", "fill", day(10), None, 22, day(-12)),
            ("notified a year off", "fill", day(10), None, 6, day(4)),
            ("no dates", "fill", day(LATER), None, 9, day(LATER - 9)),
            *(
                (f"known {n}", "test", day(LATER), n, 3, day(LATER - 3))
                for n in (0, 59, 60)
            ),
        ],
    )


def test_onset_defaults_to_report_date_without_training_cases(spark):
    imputed = impute_onset_dates(
        make_clean_df(spark, [make_case("1", 10, notificacion=3)])
    )
    assert imputed.collect() == [("1", "fill", day(10), None, 0, day(10))]
