"""Brute-force DuckDB reference queries that define the expected output of some corpus jobs.

Each query is named after its job and reads the ``documents`` view.
"""

from pathlib import Path


def equivalent_statements() -> dict[str, str]:
    """Load all reference queries, keyed by job name."""
    files = sorted(Path(__file__).parent.glob("*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in files}
