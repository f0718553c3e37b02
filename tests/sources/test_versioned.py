"""Versioned tables support atomic upserts by key and retries after a failed write."""

from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from casetide.sources import versioned
from casetide.sources.versioned import VersionedTable
from tests.builders import make_df
from tests.support import assert_rows

SCHEMA = "key string, value int"


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), SCHEMA, ("key",), parts_per_fold=3)


def rows(spark, values_by_key):
    return make_df(spark, SCHEMA, values_by_key.items())


def test_unwritten_table_is_empty(table):
    assert not table.exists()
    assert (table.read().columns, table.read().collect()) == (["key", "value"], [])


def test_merge_matches_dict_update_at_every_version(spark, table, tmp_path):
    updates = [{"a": 1, None: 1}, {}, {"a": None, "b": 2}, {None: 3}, {"b": 4, None: 4}]
    expected = {}
    for version, changes in enumerate(updates):
        table.merge(rows(spark, changes), version)
        assert_rows(table.read(version - 1), list(expected.items()))
        expected |= changes
        assert_rows(table.read(), list(expected.items()))
    assert table.next_version() == len(updates)
    assert not (tmp_path / "part=0").exists()


def test_failed_write_preserves_previous_version_and_can_be_retried(spark, table):
    table.replace(rows(spark, {"a": 1}), 0)
    failing_df = spark.range(1).select(
        F.lit("a").alias("key"), (1 / F.col("id")).alias("value")
    )
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        table.merge(failing_df, 1)
    assert_rows(table.read(), [("a", 1)])
    for changes in ({"c": 3}, {"b": 2}):
        table.merge(rows(spark, changes), 1)
    assert_rows(table.read(), [("a", 1), ("b", 2)])


def test_truncated_manifest_is_ignored(spark, table, tmp_path):
    for version in range(2):
        table.merge(rows(spark, {"a": version}), version)
    manifest = tmp_path / "_manifest-1.json"
    manifest.write_text(manifest.read_text()[:20])
    assert_rows(table.read(), [("a", 0)])
    table.merge(rows(spark, {"b": 1}), 1)
    assert_rows(table.read(), [("a", 0), ("b", 1)])


def test_rejects_stale_version_after_checkpoint_loss(spark, table):
    table.replace(rows(spark, {"a": 1}), 5)
    with pytest.raises(ValueError, match="new output folder"):
        table.replace(rows(spark, {"a": 2}), 0)


def test_parts_from_previous_run_are_retained(spark, table, tmp_path):
    VersionedTable(spark, str(tmp_path), SCHEMA).replace(rows(spark, {"a": 0}), 0)
    for version in range(1, 4):
        table.replace(rows(spark, {"a": version}), version)
    assert sorted(path.name for path in tmp_path.glob("part=*")) == [
        "part=0",
        "part=2",
        "part=3",
    ]


class InMemoryStore:
    """Fake file system that lets tests write thousands of versions quickly."""

    def __init__(self):
        self.files = {}
        self.calls = Counter()
        self.bytes_written = 0

    def rows_of(self, size):
        def parquet(path, mode):
            self.write_text(None, path, size)
            self.bytes_written += size

        return SimpleNamespace(write=SimpleNamespace(parquet=parquet))

    def read_text(self, spark, path):
        self.calls["read"] += 1
        return self.files.get(path, "")

    size_in_bytes = read_text

    def write_text(self, spark, path, content):
        self.calls["write"] += 1
        self.files[path] = content

    def remove(self, spark, path):
        self.calls["remove"] += 1
        del self.files[path]


@pytest.fixture
def store(monkeypatch):
    store = InMemoryStore()
    monkeypatch.setattr(versioned, "folders", store)
    monkeypatch.setattr(
        VersionedTable,
        "_combined",
        lambda _, parts: store.rows_of(sum(size for _, size in parts)),
    )
    return store


def test_file_system_calls_per_update_do_not_grow_with_version_count(store):
    table = VersionedTable(None, "table", SCHEMA)
    calls_by_version = []
    for version in range(5001):
        store.calls.clear()
        table.replace(store.rows_of(100), version)
        calls_by_version.append(dict(store.calls))
    assert calls_by_version[5000] == calls_by_version[10] and len(store.files) == 4


def test_small_merges_have_bounded_io_and_do_not_rewrite_large_base(store):
    table = VersionedTable(None, "table", SCHEMA, ("key",))
    table.replace(store.rows_of(10**9), 0)
    for version in range(1, 5001):
        table.merge(store.rows_of(100), version)
        assert len(store.files) < 25
    assert "table/part=0" in store.files and store.calls.total() < 8 * 5000
    assert store.bytes_written - 10**9 < 12 * 5000 * 100
