"""Console output for job results. The row limit affects only the display, not the results."""

from threading import Lock

from pyspark.sql import DataFrame

DISPLAY_ROWS = 20

# Concurrent streaming queries print from separate threads.
_PRINT_LOCK = Lock()


def show(title: str, df: DataFrame, limit: int = DISPLAY_ROWS) -> None:
    """Print the first ``limit`` rows, untruncated, under a title."""
    with _PRINT_LOCK:
        print(title)
        df.show(limit, truncate=False)
