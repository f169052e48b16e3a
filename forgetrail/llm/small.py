"""Joining with a side that is usually small, without trusting that it is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` ready for a broadcast join if it has at most ``max_rows`` rows, else ``df`` for an ordinary join.

    Meant for narrow rows. A small result is computed once, here, and kept as a
    local table; at most ``max_rows + 1`` rows ever reach the driver.
    """
    rows = df.limit(max_rows + 1).toArrow()
    if rows.num_rows > max_rows:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))
