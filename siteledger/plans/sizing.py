"""Size partitions by row count so that they stay bounded as the table grows."""

import math

from pyspark.sql import DataFrame

#: The target and the maximum average number of rows per partition.
_WANTED_ROWS, _MOST_ROWS = 300_000, 1_500_000

#: Above this many partitions, Spark sorts rows in memory before the shuffle write.
_BYPASS_MERGE_THRESHOLD = 200


def repartition_by_row_count(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition ``df``, which has at most ``n_rows`` rows, by ``keys`` before an in-memory step.

    Adaptive query execution sizes partitions by compressed bytes and never exceeds the session's
    configured partition count, so such a step's memory usage would otherwise grow with the table.
    """
    target_partitions = min(math.ceil(n_rows / _WANTED_ROWS), _BYPASS_MERGE_THRESHOLD)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(target_partitions, math.ceil(n_rows / _MOST_ROWS), parallelism), *keys
    )
