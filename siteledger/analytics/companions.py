"""Per-pivot correlation between daily work volumes and resource usage."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from siteledger.model import (
    DOUBLE,
    INT,
    LINE_KEYS,
    LINE_SCHEMA,
    PIVOT_KEYS,
    STRING,
    ZERO_TOLERANCE,
    schema,
)
from siteledger.operators.pivot import Pivots

#: A series is treated as constant if its range (max - min) is within this tolerance.
_CONSTANT_TOLERANCE = 1e-6

_RESULT_SCHEMA = schema(
    LINE_SCHEMA, n_dates=INT, resource_name=STRING, correlation=DOUBLE
)


def find_most_correlated_resources(pivots: Pivots) -> DataFrame:
    """Find the resource line with the highest Pearson correlation for each work line in each pivot.

    Missing cells are filled with zero, and ties are broken by smallest name. Constant series are
    never matched; an unmatched work has a null ``resource_name`` and ``correlation``.
    """
    return pivots.apply(_correlate_pivot_lines, _RESULT_SCHEMA, fill=0)


def _correlate_pivot_lines(pivot: pd.DataFrame) -> pd.DataFrame:
    series = pivot.iloc[:, pivot.columns.get_loc(PIVOT_KEYS[-1]) + 1 :].to_numpy()
    is_work = pivot["is_work"].to_numpy()
    is_varying = np.ptp(series, axis=1) > _CONSTANT_TOLERANCE
    best_names = np.full(len(pivot), None)
    max_corr = np.full(len(pivot), np.nan)
    work_idx = np.flatnonzero(is_work & is_varying)
    resource_idx = np.flatnonzero(~is_work & is_varying)
    if len(resource_idx):
        all_names = pivot["name"].to_numpy()
        resource_idx = resource_idx[np.argsort(all_names[resource_idx])]
        correlations = (
            _standardise(series[work_idx]) @ _standardise(series[resource_idx]).T
        )
        correlations[np.abs(correlations) <= ZERO_TOLERANCE] = 0
        max_corr[work_idx] = correlations.max(axis=1)
        first_max_idx = (
            correlations >= max_corr[work_idx, None] - ZERO_TOLERANCE
        ).argmax(axis=1)
        best_names[work_idx] = all_names[resource_idx[first_max_idx]]
    lines = pivot[list(LINE_KEYS)].assign(
        n_dates=series.shape[1], resource_name=best_names, correlation=max_corr
    )
    return lines[is_work]


def _standardise(series: np.ndarray) -> np.ndarray:
    centred = series - series.mean(axis=1, keepdims=True)
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)
