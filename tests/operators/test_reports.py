"""Tests for the sort order and totals of the standard reports."""

from datetime import date

import pytest

from casetide.operators import reports
from tests.builders import make_clean_case, make_clean_df


def test_top_departments_breaks_ties_alphabetically(spark):
    names = [f"D{i:02}" for i in range(16)]
    cases = [make_clean_case(departamento=name) for name in [*reversed(names), "D15"]]
    assert reports.top_departments(make_clean_df(spark, cases)).collect() == [
        ("D15", 2, 1),
        *((name, 1, rank) for rank, name in enumerate(names[:14], start=2)),
    ]


def test_cases_by_month_is_chronological_and_omits_empty_months(spark):
    days = [date(2021, 10, 1), date(2020, 12, 31), date(2021, 2, 1), date(2021, 10, 31)]
    cases_df = make_clean_df(
        spark, [make_clean_case(fecha_reporte=day) for day in days]
    )
    assert reports.cases_by_month(cases_df).collect() == [
        (2020, 12, 1),
        (2021, 2, 1),
        (2021, 10, 2),
    ]


def test_single_pass_reports_match_individual_reports(spark):
    cases_df = make_clean_df(
        spark,
        [
            make_clean_case(
                departamento=f"D{i**2 % 41}",
                sexo="FFM"[i % 3],
                recuperado=["Activo", "Recuperado"][i % 2],
                fecha_reporte=date(2021, 1 + i % 12, 1),
                edad_anios=float(i),
            )
            for i in range(101)
        ],
    )
    combined = reports.case_reports(cases_df)
    individual = {
        "cases_by_dept": reports.top_departments(cases_df).drop("row_no"),
        "cases_by_sex": reports.cases_by(cases_df, "sexo"),
        "cases_by_status": reports.cases_by(cases_df, "recuperado"),
        "cases_by_contagion": reports.cases_by(cases_df, "tipo_contagio"),
        "cases_by_month": reports.cases_by_month(cases_df),
    }
    assert list(combined.tables) == list(individual)
    for name, report_df in individual.items():
        assert combined.tables[name].collect() == report_df.collect()
    assert (combined.total_cases, combined.mean_age) == (101, pytest.approx(50))


def test_mean_age_is_none_for_empty_input(spark):
    result = reports.case_reports(make_clean_df(spark, []))
    assert (result.total_cases, result.mean_age) == (0, None)
