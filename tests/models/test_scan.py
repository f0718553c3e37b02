"""Tests for the space-time scan against a brute-force cylinder search on synthetic maps."""

import math
from itertools import combinations, product

import numpy as np
import pytest

from casetide.models import cylinders, scan
from casetide.models.scan import CaseMap, ScanSettings, space_time_clusters
from tests.builders import day, make_df, make_input_df, municipality
from tests.support import assert_rows

WEEKS = 20
SETTINGS = ScanSettings(replicates=39, significance=0.1)
GRID = {
    f"{x}{y}": (100.0 * x - 33, 100.0 * y - 27) for x, y in product(range(6), repeat=2)
}


def residents(code):
    return 1000 * (1 + int(code) % 3)


def make_baseline_counts(positions):
    """Generate weekly Poisson case counts proportional to population and one national wave."""
    wave = 1 + np.sin(np.linspace(0, np.pi, WEEKS)) * 3
    rng = np.random.default_rng(14)
    return {code: rng.poisson(wave * residents(code) / 500) for code in positions}


def collect_scan_clusters(spark, positions, weekly_counts):
    excluded_counts = {
        code: [400] for code in ("no position", "no residents", "unknown", None)
    }
    cases = [
        (code, day(7 * week + index % 7))
        for code, counts in (weekly_counts | excluded_counts).items()
        for week, count in enumerate(counts)
        for index in range(count)
    ]
    all_positions = positions | {
        "no position": (None, None),
        "no residents": (0.0, 0.0),
    }
    municipalities = [
        municipality(code, x=x, y=y) for code, (x, y) in all_positions.items()
    ]
    populations = {code: residents(code) for code in positions} | {
        "no position": 500,
        "no residents": 0,
    }
    clusters_df = space_time_clusters(
        make_df(spark, "ciudad_municipio string, fecha_reporte date", cases),
        make_input_df(spark, "municipalities", municipalities),
        make_input_df(
            spark, "census_counts", [(c, "F", 0, n) for c, n in populations.items()]
        ),
        SETTINGS,
    )
    return sorted(clusters_df.collect(), key=lambda row: -row.log_likelihood_ratio)


def get_population_shares(positions):
    populations = np.array([residents(code) for code in positions])
    return populations / populations.sum()


def simulate_replicates(counts, shares, n_replicates):
    weekly_totals = counts.sum(axis=0)
    return [
        np.random.default_rng([0, n]).multinomial(weekly_totals, shares).T
        for n in range(n_replicates)
    ]


def enumerate_cylinders(positions, count_matrices):
    """Yield every cylinder with its case count and log-likelihood ratio per area-by-week matrix."""
    shares = get_population_shares(positions)
    weekly_totals = count_matrices[0].sum(axis=0)
    total = weekly_totals.sum()
    weeks = np.arange(len(weekly_totals))
    periods = [
        p
        for p in combinations(range(len(weeks) + 1), 2)
        if weekly_totals[slice(*p)].any()
    ]
    in_period = np.array(
        [(start <= weeks) & (weeks < end) for start, end in periods], float
    ).T
    for centre, centre_position in positions.items():
        distances = np.array(
            [math.dist(centre_position, position) for position in positions.values()]
        )
        for radius in np.unique(distances)[:-1]:
            circle = np.flatnonzero(distances <= radius)
            weekly_counts = np.array(count_matrices)[:, circle].sum(axis=1)
            observed = weekly_counts @ in_period
            expected = shares[circle].sum() * (weekly_totals @ in_period)
            clipped = np.maximum(observed, expected)
            outside_term = (total - clipped) * np.log(
                np.maximum(total - clipped, 1e-9) / (total - expected)
            )
            llrs = clipped * np.log(clipped / expected) + outside_term
            for period, *stats in zip(periods, observed.T, expected, llrs.T):
                yield centre, radius, circle, *period, *stats


def clusters_by_brute_force(positions, weekly_counts):
    counts = np.array(list(weekly_counts.values()))
    count_matrices = [
        counts,
        *simulate_replicates(
            counts, get_population_shares(positions), SETTINGS.replicates
        ),
    ]
    candidates = list(enumerate_cylinders(positions, count_matrices))
    null_max_llrs = np.max([llrs[1:] for *_, llrs in candidates], axis=0)
    candidates = [
        cylinder for cylinder in candidates if cylinder[-1][0] > null_max_llrs.min()
    ]
    candidates.sort(key=lambda c: (-round(c[-1][0], 6), c[1], c[0], c[4] - c[3]))
    covered = np.zeros(counts.shape, bool)
    clusters = []
    for centre, radius, circle, start, end, observed, expected, llrs in candidates:
        p_value = (1 + (null_max_llrs >= llrs[0]).sum()) / (1 + SETTINGS.replicates)
        if p_value <= SETTINGS.significance and not covered[circle, start:end].any():
            covered[circle, start:end] = True
            stats = (
                observed[0],
                expected,
                observed[0] / expected,
                round(llrs[0], 6),
                p_value,
            )
            week_range = day(7 * start), day(7 * (end - 1))
            clusters.append((centre, radius, len(circle), *week_range, *stats))
    return clusters


def test_detects_full_extent_of_large_outbreak_and_matches_brute_force(spark):
    weekly_counts = make_baseline_counts(GRID)
    for code in GRID:
        if math.dist(GRID[code], GRID["22"]) < 150:
            weekly_counts[code][3:15] *= 3
        weekly_counts[code][17] = 0
    weekly_counts["55"][WEEKS - 1] += 40
    weekly_counts["50"][0] += 14
    clusters = collect_scan_clusters(spark, GRID, weekly_counts)

    assert clusters[0][:5] == (
        "22",
        pytest.approx(141.42, abs=0.01),
        9,
        day(7 * 3),
        day(7 * 14),
    )
    assert clusters[1][:5] == ("55", 0.0, 1, day(7 * 19), day(7 * 19))
    assert_rows(clusters, clusters_by_brute_force(GRID, weekly_counts))


def test_keeps_disjoint_clusters_that_overlap_a_rejected_candidate(spark):
    positions = {f"{n:02}": (float(n * n), 0.0) for n in range(12)}
    weekly_counts = make_baseline_counts(positions)
    # The circle covering both outbreaks scores lower than the first and higher than the second.
    weekly_counts["03"][5:7] += 150
    weekly_counts["05"][5:7] += 60
    clusters = collect_scan_clusters(spark, positions, weekly_counts)
    assert [row[:3] for row in clusters[:2]] == [("03", 0.0, 1), ("05", 0.0, 1)]
    assert_rows(clusters, clusters_by_brute_force(positions, weekly_counts))


@pytest.mark.parametrize("cases_per_cell", [0.05, 3, 10**7])
def test_pruning_preserves_top_k_replicates(cases_per_cell, monkeypatch):
    monkeypatch.setattr(cylinders, "RING_GROWTH", 1.5)
    shares = get_population_shares(GRID)
    weekly_totals = np.ceil(
        np.array([0.01, 1, 30, 4, 0.2, 9]) * cases_per_cell * len(GRID)
    ).astype(int)
    count_matrices = simulate_replicates(weekly_totals[None], shares, 30)
    expected = np.max(
        [llrs for *_, llrs in enumerate_cylinders(GRID, count_matrices)], axis=0
    )
    case_map = CaseMap(np.array(list(GRID.values())), shares, count_matrices[0])
    for top_k in (3, 30):
        actual = scan._simulate_max_ratios(
            case_map, range(len(GRID)), range(30), top_k, seed=0
        )
        assert np.sort(actual)[-top_k:] == pytest.approx(
            np.sort(expected)[-top_k:], rel=1e-5
        )


def test_national_wave_alone_returns_no_clusters(spark):
    assert collect_scan_clusters(spark, GRID, make_baseline_counts(GRID)) == []


def test_single_municipality_returns_no_clusters(spark):
    positions = {"11": (0.0, 0.0)}
    assert (
        collect_scan_clusters(spark, positions, make_baseline_counts(positions)) == []
    )
