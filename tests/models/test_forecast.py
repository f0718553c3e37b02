"""Tests that forecasts beat a naive baseline and do not leak data from the target week."""

from casetide.models.forecast import weekly_case_forecast
from casetide.plans.inputs import read_clean_cases, register
from tests.builders import (
    make_clean_case,
    make_clean_df,
    day,
    make_input_df,
    municipality,
)
from tests.support import assert_rows


def collect_forecasts(spark, weekly_counts):
    """Return the forecasts, oldest first, for one department that reports on Sundays."""
    cases = [
        make_clean_case(fecha_reporte=day(7 * week + 6), ciudad_municipio=code)
        for week, count in enumerate(weekly_counts)
        for code in [None, "99999", *["05001"] * count]
    ]
    municipalities_df = make_input_df(
        spark, "municipalities", map(municipality, ["05001", "07001"])
    )
    return sorted(
        weekly_case_forecast(make_clean_df(spark, cases), municipalities_df).collect()
    )


def test_rolling_backtest_beats_previous_week_baseline(spark, large_dir):
    result = weekly_case_forecast(
        read_clean_cases(spark, large_dir), register(spark, large_dir)
    )
    backtest = result.dropna().toArrow().to_pandas()
    assert len(backtest) == 26 * backtest.cod_departamento.nunique()
    total_abs_error = (backtest.forecast - backtest.actual_cases).abs().sum()
    assert (
        total_abs_error
        < 0.9 * (backtest.previous_cases - backtest.actual_cases).abs().sum()
    )


def test_future_cases_do_not_leak_into_earlier_forecasts(spark):
    history = [10 + week**2 % 37 for week in range(30)]
    no_surge = collect_forecasts(spark, [*history, 0, 0])
    surge = collect_forecasts(spark, [*history, 300, 900])
    assert no_surge[-3].week_start == day(7 * len(history))
    assert_rows(
        *([(row[1], row.forecast) for row in rows[:-2]] for rows in (no_surge, surge))
    )
    assert no_surge[-2].forecast < surge[-2].forecast


def test_forecasts_every_week_with_short_history(spark):
    rows = collect_forecasts(spark, [4, 0, 6])
    assert [row.week_start for row in rows] == [day(7 * week) for week in range(-23, 4)]
    assert [row[2:4] for row in rows[-5:]] == [
        (0, 0),
        (4, 0),
        (0, 4),
        (6, 0),
        (None, 6),
    ]
    assert all(row.cod_departamento == "05" and row.forecast >= 0 for row in rows)
