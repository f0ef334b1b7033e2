"""Vector validation in Spark and list conversions between Arrow and NumPy."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select ``vec_id`` and ``vector`` (doubles) from rows with an id and only finite values."""
    all_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    return df.select(
        F.col(id_col).cast("bigint").alias("vec_id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    ).where(F.col("vec_id").isNotNull() & all_finite)


def to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, min_width: int = 0, fill: float = 0
) -> np.ndarray:
    """Convert lists to matrix rows, padded to the longest list and at least ``min_width``."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    values = lists.flatten().to_numpy()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.full((len(lists), lengths.max(initial=min_width)), fill, values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent row index of each value in the flattened lists."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths())
