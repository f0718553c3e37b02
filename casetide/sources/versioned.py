"""Versioned Parquet tables with atomic upserts.

A table is a list of *parts* that are merged on read: later rows replace earlier ones with the same
key. A small manifest lists the parts, and writing it commits the update. Commits alternate between
two manifest slots, which hold the current and previous versions. A job that fails mid-write
therefore leaves the last version readable, and a restarted stream can replay its last batch.

The cost of an update does not depend on the number of earlier updates. Compaction is size-tiered,
merging only parts of similar size, and a writer deletes its parts once no manifest references them.
"""

import json
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetide.functions.columns import all_of
from casetide.sources import folders

ROWS_PER_SORTED_PAGE = 1_000


class _Manifest(NamedTuple):
    """A table version, its manifest slot (0 or 1), and each part's number and size in bytes."""

    version: int
    slot: int
    parts: list[list[int]]


_EMPTY_MANIFEST = _Manifest(-1, 1, [])


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer table that can be read at its current or previous version.

    Attributes:
        keys: the columns that identify a row, compared with null-safe equality.
        sorted_by: a key column to sort parts by, so that filters on it can skip Parquet pages.
        parts_per_fold: the minimum number of parts needed to trigger a compaction.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...] = ()
    sorted_by: str | None = None
    parts_per_fold: int = 10
    _own_parts: set[int] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def replace(self, rows: DataFrame, version: int) -> None:
        """Overwrite the table with ``rows``."""
        self._update(rows, version, keep_rows=False)

    def merge(self, updates: DataFrame, version: int) -> None:
        """Upsert one row per key. The cost scales with the size of ``updates``."""
        self._update(updates, version, keep_rows=True)

    def read(
        self, version: int | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read the table as of ``version`` (default: latest). An unwritten table is empty.

        ``where`` is a predicate on the key columns, pushed down to each part.
        """
        return self._combined(self._as_of(self._manifests(), version).parts, where)

    def next_version(self) -> int:
        """Return the last committed version plus one, or 0 if nothing has been committed."""
        return self._manifests()[-1].version + 1

    def exists(self) -> bool:
        """Check whether any version has been committed."""
        return self.next_version() > 0

    def _manifests(self) -> list[_Manifest]:
        """Return the manifests of readable versions, oldest first, ignoring truncated ones."""
        contents = (
            folders.read_text(self.spark, self._manifest_path(slot)) for slot in (0, 1)
        )
        manifests = sorted(
            _Manifest(**json.loads(text)) for text in contents if text.endswith("\n")
        )
        return [_EMPTY_MANIFEST, *manifests][-2:]

    def _as_of(self, manifests: list[_Manifest], version: int | None) -> _Manifest:
        candidates = [m for m in manifests if version is None or m.version <= version]
        if not candidates:
            raise ValueError(
                f"{self.path} no longer holds version {version}. "
                "A stream that starts with a new checkpoint needs a new output folder."
            )
        return candidates[-1]

    def _update(self, rows: DataFrame, version: int, keep_rows: bool) -> None:
        manifests = self._manifests()
        self._as_of(manifests[-1:], version)
        prev_manifest = self._as_of(manifests, version - 1)
        part_number = 1 + max(
            (part[0] for m in manifests for part in m.parts), default=-1
        )
        parts = [
            *(prev_manifest.parts if keep_rows else []),
            self._store(rows, part_number),
        ]
        for start in range(len(parts) - self.parts_per_fold + 1):
            if parts[start][1] <= sum(size for _, size in parts[start + 1 :]):
                parts[start:] = [
                    self._store(self._combined(parts[start:]), part_number + 1)
                ]
                break
        new_manifest = _Manifest(version, 1 - prev_manifest.slot, parts)
        manifest_json = json.dumps(new_manifest._asdict()) + "\n"
        folders.write_text(
            self.spark, self._manifest_path(new_manifest.slot), manifest_json
        )
        for stale_part in self._own_parts - {
            part[0] for part in prev_manifest.parts + new_manifest.parts
        }:
            folders.remove(self.spark, self._part_path(stale_part))
            self._own_parts.remove(stale_part)

    def _store(self, rows: DataFrame, number: int) -> list[int]:
        writer = rows.write
        if self.sorted_by:
            writer = rows.sortWithinPartitions(self.sorted_by).write
            writer.option("parquet.page.row.count.limit", ROWS_PER_SORTED_PAGE)
        writer.parquet(self._part_path(number), mode="overwrite")
        self._own_parts.add(number)
        return [number, folders.size_in_bytes(self.spark, self._part_path(number))]

    def _combined(
        self, parts: list[list[int]], where: Column | None = None
    ) -> DataFrame:
        base = self._load(parts[:1], where).drop("part")
        if len(parts) < 2:
            return base
        updates = self._load(parts[1:], where)
        if len(parts) > 2:
            newest_first = Window.partitionBy(*self.keys).orderBy(F.desc("part"))
            updates = updates.withColumn(
                "age", F.row_number().over(newest_first)
            ).filter("age = 1")
        updates = updates.select(*base.columns)
        join_condition = all_of(base[key].eqNullSafe(updates[key]) for key in self.keys)
        return base.join(updates, join_condition, "left_anti").union(updates)

    def _load(self, parts: list[list[int]], where: Column | None) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        if parts:
            reader = reader.option("basePath", self.path)
        rows = reader.parquet(*(self._part_path(number) for number, _ in parts))
        return rows if where is None else rows.filter(where)

    def _part_path(self, number: int) -> str:
        return f"{self.path}/part={number}"

    def _manifest_path(self, slot: int) -> str:
        return f"{self.path}/_manifest-{slot}.json"
