"""Helpers for measuring a job's resource usage."""

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from threading import Event

from pyspark.sql import SparkSession


def _file_sizes(roots: list[str]) -> dict[str, int]:
    sizes = {}
    for folder, _, names in (entry for root in roots for entry in os.walk(root)):
        for name in names:
            with suppress(FileNotFoundError):
                sizes[f"{folder}/{name}"] = os.path.getsize(f"{folder}/{name}")
    return sizes


def peak_scratch_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the peak bytes used by its shuffles, checkpoints and scratch tables."""
    roots = [spark.conf.get(key) for key in ("spark.local.dir", "spark.checkpoint.dir")]
    existing_files = _file_sizes(roots)
    finished = Event()

    def poll_peak_usage() -> int:
        peak = 0
        while not finished.wait(0.2):
            sizes = _file_sizes(roots)
            peak = max(peak, sum(sizes[path] for path in sizes.keys() - existing_files))
        return peak

    with ThreadPoolExecutor(1) as pool:
        peak_future = pool.submit(poll_peak_usage)
        try:
            job()
        finally:
            finished.set()
    return peak_future.result()
