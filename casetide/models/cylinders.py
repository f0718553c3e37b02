"""Vectorised scoring of cylinders (circle and time period) for the space-time scan.

A circle is described by its population ``share`` and its weekly ``excess`` (observed minus expected
cases). Circles of similar size are grouped into a *ring*, whose maximum weekly excess is an upper
bound for all of them. Most rings have no period that reaches a given log-likelihood ratio (LLR).
`Periods.screen` prunes those in one pass over the weeks, so only the rest need a full search.
"""

import math

import numpy as np

# Growth factors for a period's cases along one screening chord, and for share odds within a ring.
CHORD_GROWTH = 6.0
RING_GROWTH = 1.04
# Screening uses a threshold slightly below the requested LLR, which also absorbs rounding errors.
SLACK = 1.02


def ring_bounds(shares: np.ndarray) -> np.ndarray:
    """Bin circles sorted by ascending share into rings: ring ``i`` is ``bounds[i]:bounds[i + 1]``."""
    bins = np.floor(np.log(shares / (1 - shares)) / math.log(RING_GROWTH))
    return np.append(np.flatnonzero(np.diff(bins, prepend=np.inf)), len(shares))


class Periods:
    """All contiguous week ranges, built from national weekly case counts, which must be nonzero."""

    def __init__(self, national_cases: np.ndarray):
        self.national = national_cases
        self.total = float(national_cases.sum())
        self.firsts, self.ends = np.triu_indices(len(national_cases) + 1, 1)
        prefix_sums = np.cumulative_sum(
            national_cases, dtype=float, include_initial=True
        )
        self.cases = prefix_sums[self.ends] - prefix_sums[self.firsts]
        num_chords = 1 + int(math.log(self.total / national_cases.min(), CHORD_GROWTH))
        self._knots = np.geomspace(
            national_cases.min() * 0.99, self.total, num_chords + 1
        )
        lower_half = np.geomspace(1e-15, 0.5, 400)
        self._expected = self.total * np.concatenate(
            [[0], lower_half, 1 - lower_half[-2::-1], [1]]
        )
        self._needed: dict[int, np.ndarray] = {}

    def ratio(self, excess: np.ndarray, expected: np.ndarray) -> np.ndarray:
        """Return the log-likelihood ratio of cylinders with a positive excess."""
        inside = expected + excess
        outside = np.maximum(self.total - expected - excess, 1e-300)
        expected_outside = np.maximum(self.total - expected, 1e-300)
        return inside * np.log(inside / expected) + outside * np.log(
            outside / expected_outside
        )

    def _needed_excess(self, expected: np.ndarray, min_llr: float) -> np.ndarray:
        """Return a lower bound on the excess a cylinder needs to reach ``min_llr``."""
        level = math.floor(math.log(min_llr, SLACK) - 0.1)
        if level not in self._needed:
            grid = self._expected[1:-1]
            low, high = np.zeros(len(grid)), self.total - grid
            for _ in range(50):
                mid = (low + high) / 2
                meets_level = self.ratio(mid, grid) >= SLACK**level
                low = np.where(meets_level, low, mid)
                high = np.where(meets_level, mid, high)
            self._needed[level] = np.pad(low, 1)
        return np.interp(expected, self._expected, self._needed[level])

    def screen(
        self, max_excess: np.ndarray, shares: np.ndarray, min_llr: float
    ) -> np.ndarray:
        """Return the (ring, replicate) pairs that may reach ``min_llr``, highest score first.

        ``max_excess`` is indexed by week, ring and replicate, and ``shares`` by circle. The required
        excess is a concave function of the period's case count, so any period that reaches it lies
        above one of its chords. Finding the period furthest above a line is a maximum subarray
        problem, solved with Kadane's algorithm.
        """
        bounds = ring_bounds(shares)
        edges = np.array([shares[bounds[:-1]], shares[bounds[1:] - 1]])
        min_excess = self._needed_excess(
            np.multiply.outer(self._knots, edges), min_llr
        ).min(axis=1)
        slopes = np.diff(min_excess, axis=0) / np.diff(self._knots)[:, None]
        penalties = np.multiply.outer(self.national, slopes).astype(max_excess.dtype)[
            ..., None
        ]
        running_sum, max_sum, zero = np.zeros(
            (3, len(slopes), *max_excess.shape[1:]), max_excess.dtype
        )
        for weekly_excess, penalty in zip(max_excess, penalties):
            running_sum += weekly_excess
            running_sum -= penalty
            np.maximum(running_sum, zero, out=running_sum)
            np.maximum(max_sum, running_sum, out=max_sum)
        intercepts = np.maximum(min_excess[:-1] - slopes * self._knots[:-1, None], 1e-9)
        scores = (max_sum / intercepts[..., None]).max(axis=0)
        return np.argwhere(scores > 1)[np.argsort(-scores[scores > 1], kind="stable")]

    def strongest(
        self, excess: np.ndarray, shares: np.ndarray, min_llr: float
    ) -> tuple[float, int, int, int]:
        """Return a ring's maximum LLR with its circle, start week and exclusive end week.

        The result is exact if it reaches ``min_llr``. ``excess`` is indexed by circle and week.
        """
        # The LLR is bounded above by excess**2 / scale, which is much cheaper to check.
        min_expected = shares[0] * self.cases
        max_expected = shares[-1] * self.cases
        scale = (
            2 * min_expected * (self.total - max_expected) / (self.total + max_expected)
        )
        prefix_sums = np.cumulative_sum(
            excess.max(axis=0), dtype=float, include_initial=True
        )
        excess_bound = prefix_sums.take(self.ends) - prefix_sums.take(self.firsts)
        candidates = np.flatnonzero(
            excess_bound * np.abs(excess_bound) > min_llr / SLACK * scale
        )
        if not len(candidates):
            return 0.0, 0, 0, 0
        starts = self.firsts[candidates]
        ends = self.ends[candidates]
        prefix_sums = np.cumulative_sum(
            excess, axis=1, dtype=float, include_initial=True
        )
        period_excess = np.maximum(prefix_sums[:, ends] - prefix_sums[:, starts], 0)
        llrs = self.ratio(period_excess, np.outer(shares, self.cases[candidates]))
        circle, period = divmod(int(llrs.argmax()), len(candidates))
        return (
            float(llrs[circle, period]),
            circle,
            int(starts[period]),
            int(ends[period]),
        )
