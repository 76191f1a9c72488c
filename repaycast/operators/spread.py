"""How many tasks a table should be spread over."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that one task groups and sorts in a few hundred MB of memory, with several aggregations under way at a time.
ROWS_PER_TASK = 250_000


def tasks_for(table: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Number of parts that gives each about ``rows_per_task`` rows, and every core one.

    Parts sized by their bytes would hold many millions of narrow rows, which compress well but not in memory.
    """
    return max(table.sparkSession.sparkContext.defaultParallelism, -(-table.count() // rows_per_task))
