"""Turning sparse counts over time into series without gaps."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DateRange:
    """The days from ``first`` to ``last``, as date literals. Both are null if there are none."""

    first: Column
    last: Column

    @classmethod
    def spanning(cls, counts: DataFrame, day: str) -> DateRange:
        """The calendar from the earliest to the latest ``day`` of materialized ``counts``."""
        ends = counts.agg(F.min(day).cast("string"), F.max(day).cast("string")).first()
        return cls(*(F.lit(end).cast("date") for end in ends))

    @property
    def length(self) -> Column:
        """The number of days, both ends included."""
        return F.datediff(self.last, self.first) + 1

    def fill(
        self, counts: DataFrame, areas: DataFrame, day: str, step_days: int = 1
    ) -> DataFrame:
        """Give every row of ``areas`` a row on every step of the calendar.

        ``counts`` has the columns of ``areas``, the ``day`` and numeric measures, which are 0
        where it has no row.
        """
        steps = F.sequence(self.first, self.last, F.make_dt_interval(F.lit(step_days)))
        keys = [*areas.columns, day]
        measures = [name for name in counts.columns if name not in keys]
        grid = areas.withColumn(day, F.explode(steps))
        return grid.join(counts, keys, "left").fillna(0, measures)

    def curves(
        self, counts: DataFrame, areas: DataFrame, day: str, step_days: int = 1
    ) -> DataFrame:
        """Like `fill`, but one row per area with ``curve``, the array of its ``cases`` in order."""
        in_order = F.sort_array(F.collect_list(F.struct(day, "cases")))
        series = self.fill(counts, areas, day, step_days)
        return series.groupBy(*areas.columns).agg(in_order["cases"].alias("curve"))
