"""Tests for the epidemiological metrics, using inputs small enough to verify by hand."""

import math

import pytest

from casetide.operators import breakdowns, curves, delays, rates, spread
from tests.builders import (
    make_clean_case,
    make_clean_df,
    day,
    make_input_df,
    municipality,
)
from tests.support import assert_rows


def reported(counts, step=1):
    """Build cases for one location from report counts spaced ``step`` days apart."""
    return [
        make_clean_case(fecha_reporte=day(step * index))
        for index, count in enumerate(counts)
        for _ in range(count)
    ]


def test_doubling_time_is_half_a_week_when_cases_quadruple_weekly(spark):
    curve_df = curves.daily_epidemic_curve(
        make_clean_df(spark, reported([7, 28], step=7))
    )
    assert max(curve_df.collect())[1:] == (day(7), 28, 35, 4.0, 4.0, pytest.approx(3.5))


def test_reproduction_number_is_one_for_constant_incidence(spark):
    last_row = max(
        curves.reproduction_number(make_clean_df(spark, reported([100] * 21))).collect()
    )
    assert last_row[2:] == pytest.approx(
        (700, 700, 701 / 700.2, math.sqrt(701) / 700.2)
    )


def test_alert_requires_z_score_above_three_and_full_baseline(spark):
    baseline = [1, 1, 1, 2, 3, 3, 3]

    def get_alerts(count):
        return curves.outbreak_alerts(
            make_clean_df(spark, reported([*baseline, 0, 50, count]))
        )

    assert_rows(get_alerts(5), [])
    assert_rows(get_alerts(6), [("NORTE", "ALTO", day(9), 6, 2.0, 1.0, 4.0)])


def test_wave_requires_three_weeks_strictly_above_mean(spark):
    weekly_counts = [5, 6, 6, 4, 9, 9, 0, 0, 0, 1]
    waves_df = curves.epidemic_waves(
        make_clean_df(spark, reported(weekly_counts, step=7))
    )
    assert waves_df.collect() == [("NORTE", 1, day(0), day(14), day(7), 6, 17, 0)]


def test_case_is_active_until_day_before_earliest_outcome(spark):
    cases = [
        make_clean_case(
            fecha_reporte=day(0), fecha_muerte=day(2), fecha_recuperado=day(9)
        ),
        make_clean_case(fecha_reporte=day(1), ubicacion="UCI", recuperado="Recuperado"),
        make_clean_case(fecha_reporte=day(3), fecha_recuperado=day(1)),
    ]
    active_df = curves.active_cases_by_day(make_clean_df(spark, cases)).drop(
        "departamento"
    )
    assert_rows(
        active_df,
        [(day(0), 1, 0, 0), (day(1), 2, 0, 1), (day(2), 1, 0, 1), (day(3), 1, 0, 1)],
    )


def test_open_case_is_at_risk_only_until_censored(spark):
    def make_case_with_onset(onset, **outcome_dates):
        return make_clean_case(
            fecha_reporte=day(10), fecha_inicio_sintomas=day(onset), **outcome_dates
        )

    cases = [
        make_case_with_onset(0, fecha_muerte=day(1)),
        make_case_with_onset(8),
        make_case_with_onset(0, fecha_recuperado=day(5)),
        make_case_with_onset(0, fecha_recuperado=day(2), fecha_muerte=day(7)),
    ]
    assert_rows(
        delays.survival_curves(make_clean_df(spark, cases)).drop("age_band"),
        [
            (1, 4, 1, 0, 3 / 4, 1 / 4, 0.0),
            (5, 2, 0, 1, 3 / 8, 1 / 4, 3 / 8),
            (7, 1, 1, 0, 0.0, 5 / 8, 3 / 8),
        ],
    )


def test_nowcast_scales_by_expected_reporting_completeness(spark):
    onsets_and_reports = [(0, 2), (0, 3), (0, 3), (0, 28), (0, 29), (38, 39), (40, 40)]
    cases = [
        make_clean_case(fecha_inicio_sintomas=day(onset), fecha_reporte=day(report))
        for onset, report in onsets_and_reports
    ]
    nowcast_df = delays.onset_nowcast(make_clean_df(spark, cases)).drop("departamento")
    assert_rows(nowcast_df, [(day(38), 1, 0.25, 4.0), (day(40), 1, 0.0, None)])


def test_wilson_interval_matches_reference_for_one_death_in_ten(spark):
    outcomes = ["Fallecido", *["Recuperado"] * 9, "Activo"]
    cases_df = make_clean_df(
        spark, [make_clean_case(recuperado=outcome) for outcome in outcomes]
    )
    row = breakdowns.fatality_by_age_and_sex(cases_df).first()
    assert row[-3:] == pytest.approx((0.1, 0.0179, 0.4042), abs=5e-5)


def test_standardisation_removes_confounding_by_age(spark):
    residents = {
        ("05001", 0): 900,
        ("05001", 80): 100,
        ("07001", 0): 100,
        ("07001", 80): 900,
    }
    cases = [
        make_clean_case(ciudad_municipio=code, edad_anios=float(age_band))
        for (code, age_band), population in residents.items()
        for _ in range(population // (10 if age_band else 100))
    ]
    rates_df = rates.age_standardised_rates(
        make_clean_df(spark, cases),
        make_input_df(spark, "municipalities", map(municipality, ["05001", "07001"])),
        make_input_df(
            spark, "census_counts", [(c, "F", b, n) for (c, b), n in residents.items()]
        ),
    )
    assert_rows(
        rates_df.select("cod_departamento", "crude_incidence", "standard_incidence"),
        [("05", 1900.0, 5500.0), ("07", 9100.0, 5500.0)],
    )


def test_hot_spot_z_score_is_positive_in_case_cluster_and_negative_elsewhere(spark):
    hot_spots_df = spread.spatial_hot_spots(
        make_clean_df(
            spark, [make_clean_case(ciudad_municipio=code) for code in "AABB"]
        ),
        make_input_df(
            spark, "census_counts", [(code, "F", 0, 100_000) for code in "ABCD"]
        ),
        make_input_df(spark, "municipality_borders", [("A", "B"), ("B", "A")]),
    )
    assert_rows(
        hot_spots_df.select("cod_municipio", "hot_spot_z"),
        [("A", math.sqrt(3)), ("B", math.sqrt(3)), ("C", -1.0), ("D", -1.0)],
    )
