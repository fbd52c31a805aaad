"""Guards for the few places where data leaves the executors or is broadcast.

Only dimension tables with a known small size (the code book, the tuning grid) and aggregates
whose size is bounded by a parameter (classes, bins, features, models) may reach the driver.
`collect_bounded` checks that bound instead of trusting it. Joins are left to Catalyst and AQE,
which broadcast a side only when its measured size is under the configured threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row

DIMENSION_ROW_LIMIT = 100_000


class TooLargeError(ValueError):
    """A table expected to be small exceeded its bound."""


def collect_bounded(df: DataFrame, max_rows: int = DIMENSION_ROW_LIMIT, what: str = "table") -> list[Row]:
    """Collect a small table, failing loudly instead of pulling an unbounded one to the driver."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise TooLargeError(f"{what} has more than {max_rows} rows; refusing to collect it")
    return rows

