"""The space-time scan statistic (Kulldorff, 1997), with Monte Carlo p-values.

A *cylinder* is a circle of any radius around a municipality over any range of consecutive weeks.
Its expected count is the national case count for those weeks times the circle's population share.

Spark aggregates the cases into a municipality-by-week matrix. Its size depends only on the number
of municipalities and weeks, and every centre needs all of it, so it is broadcast. Each task then
scans a subset of the centres, on the observed counts and on replicates simulated under the null
hypothesis of no clusters. A cylinder is pruned only if a bound proves it cannot change the result.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide import models
from casetide.functions.columns import all_not_null
from casetide.functions.dates import week_start
from casetide.models.cylinders import Periods, ring_bounds
from casetide.operators.rates import municipal_counts, municipal_residents

# Pickle the models by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(models)

# Performance tuning only: these control how the work is split and do not affect the results.
REPLICATES_PER_TASK = 100
PASS_DEPTH = 3.0
REPLACEMENTS_PER_CLUSTER = 150

# Relative tolerance for comparing ratios, since replicates are summed in single precision.
ROUNDING_TOLERANCE = 1e-4

CLUSTER_SCHEMA = (
    "centre_code string, radius_km double, municipalities int, first_week date, last_week date, "
    "cases bigint, expected_cases double, excess_ratio double, log_likelihood_ratio double, "
    "p_value double"
)


@dataclass(frozen=True)
class ScanSettings:
    """Settings for the Monte Carlo significance test."""

    replicates: int = 99
    significance: float = 0.05
    seed: int = 0


class Cylinder(NamedTuple):
    """The ``size`` areas nearest to a centre, from week ``first`` to week ``end`` (exclusive).

    ``weakness`` is the negated log-likelihood ratio, so cylinders sort by descending ratio, with
    ties broken by the smallest radius.
    """

    weakness: float
    radius: float
    centre: int
    size: int
    first: int
    end: int


class CaseMap(NamedTuple):
    """Area coordinates, population shares and weekly case counts, omitting weeks with no cases."""

    positions: np.ndarray
    shares: np.ndarray
    cases: np.ndarray

    def excess(self, cases: np.ndarray) -> np.ndarray:
        """Return ``cases`` minus the expected counts, by area and week."""
        return cases - np.outer(self.shares, self.cases.sum(axis=0))

    def circles(self, centre: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the areas sorted by distance from a centre, and each circle's size and radius.

        The circle containing all areas is excluded because it never has excess cases.
        """
        distances = np.hypot(*(self.positions - self.positions[centre]).T)
        order = distances.argsort(kind="stable")
        boundaries = np.flatnonzero(np.diff(distances[order]))
        return order, boundaries + 1, distances[order[boundaries]]


def _simulate_max_ratios(
    case_map: CaseMap, centres: range, replicates: range, top_k: int, seed: int
) -> np.ndarray:
    """Return the maximum log-likelihood ratio of each replicate.

    Only the ``top_k`` highest are guaranteed to be exact. Each replicate randomly redistributes
    every week's national cases across the areas in proportion to population.
    """
    weekly_totals = case_map.cases.sum(axis=0)
    periods = Periods(weekly_totals)
    maxima = np.full(len(replicates), ROUNDING_TOLERANCE)
    draws = (
        np.random.default_rng([seed, replicate])
        .multinomial(weekly_totals, case_map.shares)
        .T
        for replicate in replicates
    )
    area_excess = np.stack(
        [case_map.excess(cases).astype(np.float32) for cases in draws], axis=-1
    )

    def get_threshold() -> float:
        return np.sort(maxima)[-min(top_k, len(maxima))]

    # Initialise the pruning threshold from a few circles around the first centre.
    for order, sizes, _ in map(case_map.circles, centres[:1]):
        for members in (order[:size] for size in sizes[:: len(sizes) // 8 + 1]):
            share, series = (
                case_map.shares[members].sum(keepdims=True),
                area_excess[members].sum(0).T,
            )
            ratios = [
                periods.strongest(weekly[None], share, get_threshold())[0]
                for weekly in series
            ]
            np.maximum(maxima, ratios, out=maxima)

    for centre in centres:
        order, sizes, _ = case_map.circles(centre)
        shares = case_map.shares[order].cumsum()[sizes - 1]
        bounds = ring_bounds(shares)
        offsets = [0, *sizes[bounds[1:] - 1]]
        inner_sums, peaks = np.empty(
            (2, len(bounds) - 1, *area_excess.shape[1:]), np.float32
        )
        excess = np.zeros(area_excess.shape[1:], np.float32)
        for inner_sum, peak, (start, end) in zip(inner_sums, peaks, pairwise(offsets)):
            inner_sum[:], peak[:] = excess, -np.inf
            for area in order[start:end]:
                excess += area_excess[area]
                np.maximum(peak, excess, out=peak)
        for ring, draw_idx in periods.screen(
            peaks.swapaxes(0, 1), shares, get_threshold()
        ):
            circles = slice(bounds[ring], bounds[ring + 1])
            ring_sums = area_excess[
                order[offsets[ring] : offsets[ring + 1]], :, draw_idx
            ].cumsum(axis=0)
            series = (
                inner_sums[ring, :, draw_idx]
                + ring_sums[sizes[circles] - 1 - offsets[ring]]
            )
            ratio, *_ = periods.strongest(series, shares[circles], get_threshold())
            maxima[draw_idx] = max(maxima[draw_idx], ratio)
    return maxima


class _ClusterSearch:
    """Finds the highest-ratio cylinders that share no (area, week) cell with a selected cluster."""

    def __init__(self, case_map: CaseMap, selected: Sequence[Cylinder] = ()):
        self.map = case_map
        self.periods = Periods(case_map.cases.sum(axis=0))
        self.excess = case_map.excess(case_map.cases)
        self.kept = []
        self.is_taken = np.zeros(self.excess.shape, bool)
        self.circles = cache(case_map.circles)
        for cluster in selected:
            self.keep(cluster)

    def _cells(self, cylinder: Cylinder) -> tuple[np.ndarray, slice]:
        members = self.circles(cylinder.centre)[0][: cylinder.size]
        return members, slice(cylinder.first, cylinder.end)

    def is_free(self, cylinder: Cylinder) -> bool:
        """Return True if the cylinder does not overlap any selected cluster."""
        return not self.is_taken[self._cells(cylinder)].any()

    def keep(self, cylinder: Cylinder) -> None:
        """Select a cylinder as a cluster and mark its cells as taken."""
        self.is_taken[self._cells(cylinder)] = True
        self.kept.append(cylinder)

    def strongest(
        self, centre: int, threshold: float, max_size: int
    ) -> tuple[Cylinder, int] | None:
        """Find a centre's best non-overlapping cylinder of at most ``max_size`` areas.

        Return None if no ratio exceeds ``threshold``. Otherwise return the cylinder and an updated
        size limit: no larger circle can exceed the threshold in this or any later search.
        """
        order, sizes, radii = self.circles(centre)
        order = order[:max_size]
        sizes = sizes[sizes <= max_size]
        shares = self.map.shares[order].cumsum()[sizes - 1]
        excess = self.excess[order].cumsum(axis=0)[sizes - 1]
        excess[np.logical_or.accumulate(self.is_taken[order])[sizes - 1]] = (
            -2 * self.periods.total
        )

        bounds = ring_bounds(shares)
        candidates = []
        best_ratio = threshold
        peaks = np.ascontiguousarray(np.maximum.reduceat(excess, bounds[:-1]).T)
        rings = self.periods.screen(peaks[..., None], shares, threshold)[:, 0]
        for start, stop in zip(bounds[rings].tolist(), bounds[rings + 1]):
            ring = excess[start:stop], shares[start:stop]
            ratio, circle, *weeks = self.periods.strongest(*ring, best_ratio)
            if round(ratio, 6) > threshold:
                location = (
                    float(radii[start + circle]),
                    centre,
                    int(sizes[start + circle]),
                )
                candidates.append(Cylinder(-round(ratio, 6), *location, *weeks))
                best_ratio = max(best_ratio, ratio)
        return (
            (min(candidates), int(sizes[bounds[rings.max() + 1] - 1]))
            if candidates
            else None
        )


def _run_tasks(
    spark: SparkSession,
    num_tasks: int,
    task_fn: Callable[[int], list[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``task_fn`` to each task ID in its own partition and return the rows as a DataFrame."""

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for task_id in batch["id"].tolist():
                if rows := task_fn(task_id):
                    yield pd.DataFrame(rows)

    return spark.range(num_tasks, numPartitions=num_tasks).mapInPandas(
        process_partition, schema
    )


def _top_simulated_ratios(
    spark: SparkSession, broadcast_map: Broadcast, settings: ScanSettings, top_k: int
) -> list[float]:
    """Return the ``top_k`` highest per-replicate maximum ratios, in descending order."""
    num_slices = spark.sparkContext.defaultParallelism

    def simulate_batch(task_id: int) -> list[tuple]:
        case_map, (batch, slice_id) = CaseMap(*broadcast_map.value), divmod(
            task_id, num_slices
        )
        replicates = range(settings.replicates)[batch * REPLICATES_PER_TASK :][
            :REPLICATES_PER_TASK
        ]
        centres = range(slice_id, len(case_map.shares), num_slices)
        maxima = _simulate_max_ratios(
            case_map, centres, replicates, top_k, settings.seed
        )
        return list(zip(replicates, maxima))

    num_tasks = num_slices * math.ceil(settings.replicates / REPLICATES_PER_TASK)
    partial_maxima = _run_tasks(
        spark, num_tasks, simulate_batch, "replicate int, ratio double"
    )
    maxima = partial_maxima.groupBy("replicate").agg(F.max("ratio").alias("ratio"))
    return [
        row.ratio * (1 + ROUNDING_TOLERANCE)
        for row in maxima.orderBy(F.desc("ratio")).take(top_k)
    ]


def _select_clusters(
    spark: SparkSession, broadcast_map: Broadcast, critical_value: float
) -> list[Cylinder]:
    """Greedily select non-overlapping cylinders whose ratio exceeds ``critical_value``.

    In each pass, tasks propose every centre's best cylinder, down to a fraction of the best overall
    ratio. A candidate that overlaps a newly selected cluster is replaced by its centre's next best:
    on the driver if there are few overlaps, and otherwise in another distributed pass.
    """
    num_slices = spark.sparkContext.defaultParallelism
    search = _ClusterSearch(CaseMap(*broadcast_map.value))
    selected = search.kept
    num_areas = len(search.map.shares)

    def find_candidates(slice_id: int) -> list[tuple]:
        task_search = _ClusterSearch(CaseMap(*broadcast_map.value), selected)
        threshold = critical_value
        candidates = []
        for centre in range(slice_id, num_areas, num_slices):
            if best := task_search.strongest(centre, threshold, num_areas):
                threshold = max(threshold, -best[0].weakness / PASS_DEPTH)
                candidates.append((*best[0], best[1]))
        return candidates

    schema = "weakness double, radius double, centre int, size int, first int, end int, reach int"
    while True:
        rows = sorted(_run_tasks(spark, num_slices, find_candidates, schema).collect())
        threshold = max(
            [critical_value, *(-row.weakness / PASS_DEPTH for row in rows[:1])]
        )
        pending = [
            (Cylinder(*row[:-1]), row.reach)
            for row in rows
            if -row.weakness > threshold
        ]
        while pending:
            search.keep(min(pending)[0])
            overlapping = {
                candidate for candidate in pending if not search.is_free(candidate[0])
            }
            if len(overlapping) > REPLACEMENTS_PER_CLUSTER:
                break
            next_best = (
                search.strongest(old.centre, threshold, max_size)
                for old, max_size in overlapping
            )
            pending = [*(set(pending) - overlapping), *filter(None, next_best)]
        if not pending and threshold == critical_value:
            return selected


def _build_case_map(
    clean: DataFrame, municipalities: DataFrame, census: DataFrame
) -> tuple[CaseMap, list[str], list]:
    """Build the `CaseMap` and return it with its municipality codes and week start dates."""
    populated = (
        municipalities.where(all_not_null("x_km", "y_km"))
        .join(municipal_residents(census), "cod_municipio")
        .where(F.col("residents") > 0)
        .select("cod_municipio", "x_km", "y_km", "residents")
    )
    counts = municipal_counts(clean, week_start().alias("week_start"))
    counts_pdf = counts.join(populated, "cod_municipio", "semi").toArrow().to_pandas()
    areas_pdf = populated.toArrow().to_pandas().set_index("cod_municipio").sort_index()
    pivot_pdf = counts_pdf.pivot(
        index="cod_municipio", columns="week_start", values="cases"
    )
    cases = pivot_pdf.reindex(areas_pdf.index).fillna(0).to_numpy(np.int64)
    shares = (areas_pdf["residents"] / areas_pdf["residents"].sum()).to_numpy()
    case_map = CaseMap(areas_pdf[["x_km", "y_km"]].to_numpy(), shares, cases)
    return case_map, list(areas_pdf.index), list(pivot_pdf.columns)


def space_time_clusters(
    clean: DataFrame,
    municipalities: DataFrame,
    census: DataFrame,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Detect statistically significant clusters of excess cases, of any radius and duration.

    Clusters are selected by descending log-likelihood ratio and never share a (municipality, week)
    cell. ``p_value`` ranks a cluster against the maximum ratio of each replicate, so it accounts
    for multiple testing. Municipalities without coordinates or residents are excluded.
    """
    spark = clean.sparkSession
    case_map, codes, weeks = _build_case_map(clean, municipalities, census)
    # A cluster is significant if fewer than this many replicates match or exceed its ratio.
    critical_rank = int(settings.significance * (settings.replicates + 1) + 1e-9)
    if not critical_rank or not weeks:
        return spark.createDataFrame([], CLUSTER_SCHEMA)
    broadcast_map = spark.sparkContext.broadcast(tuple(case_map))
    simulated_ratios = _top_simulated_ratios(
        spark, broadcast_map, settings, critical_rank
    )

    def to_row(cluster: Cylinder) -> tuple:
        members = case_map.circles(cluster.centre)[0][: cluster.size]
        period = slice(cluster.first, cluster.end)
        cases = int(case_map.cases[members, period].sum())
        ratio = float(-cluster.weakness)
        expected = float(
            case_map.shares[members].sum() * case_map.cases[:, period].sum()
        )
        p_value = (1 + sum(sim >= ratio for sim in simulated_ratios)) / (
            1 + settings.replicates
        )
        location = codes[cluster.centre], float(cluster.radius), cluster.size
        week_range = weeks[cluster.first], weeks[cluster.end - 1]
        return *location, *week_range, cases, expected, cases / expected, ratio, p_value

    clusters = _select_clusters(spark, broadcast_map, simulated_ratios[-1])
    return spark.createDataFrame(list(map(to_row, clusters)), CLUSTER_SCHEMA)
