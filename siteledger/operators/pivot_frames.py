"""Apply a user-defined function to each pivot, as a wide pandas DataFrame, on the executors."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from siteledger.model import schema
from siteledger.plans.joins import repartition_for_compute
from siteledger.plans.workers import distribute_library

Analysis = Callable[[pd.DataFrame], pd.DataFrame]

#: Approximate memory overhead of a line's name columns, measured in cells.
_CELLS_PER_LINE = 64


class PivotTooLarge(ValueError):
    """Raised when a pivot would exceed the per-task memory limit."""


@dataclass(frozen=True)
class PivotAnalysis:
    """An ``analysis`` function, its output schema (``columns``) and its pivot input options."""

    analysis: Analysis
    columns: StructType
    labels: Sequence[str]
    shows_works: bool
    fill: float | None
    max_cells: int

    def over(self, lines: DataFrame) -> DataFrame:
        """Run the analysis on each pivot. Sparse ``lines`` are expanded only inside the task."""
        if conflicting_columns := set(self.labels) & set(self.columns.names):
            raise ValueError(
                f"{min(conflicting_columns)} labels the pivots and cannot be a result column"
            )
        distribute_library(lines.sparkSession)
        output_schema = schema(lines.select(*self.labels).schema, self.columns)

        def analyse_group(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from self._result(self._gathered(batches))

        return (
            repartition_for_compute(lines, *self.labels)
            .groupBy(*self.labels)
            .applyInArrow(analyse_group, output_schema)
        )

    def _gathered(self, batches: Iterator[pa.RecordBatch]) -> pa.Table:
        buffered_batches, n_lines, n_cells = [], 0, 0
        for batch in batches:
            buffered_batches.append(batch)
            n_lines = n_lines + len(batch)
            n_cells = n_cells + len(batch["cells"].flatten())
            self._check_size(buffered_batches[0], n_lines * _CELLS_PER_LINE + n_cells)
        return pa.Table.from_batches(buffered_batches)

    def _result(self, lines: pa.Table) -> list[pa.RecordBatch]:
        pivot = self._widened(lines)
        if pivot.empty:
            return []
        try:
            result = self.analysis(pivot)
            if len(result) == 0:
                return []
            table = pa.Table.from_pandas(
                result, to_arrow_schema(self.columns), preserve_index=False
            )
        except Exception as error:
            error.add_note(f"While analysing the pivot {self._label(lines)}")
            raise
        for index, name in enumerate(self.labels):
            table = table.add_column(index, name, pa.repeat(lines[name][0], len(table)))
        return table.to_batches()

    def _widened(self, lines: pa.Table) -> pd.DataFrame:
        keys = [
            name for name in lines.column_names if name not in (*self.labels, "cells")
        ]
        lines = lines.sort_by([(key, "ascending") for key in keys])
        cells_by_line = lines["cells"].combine_chunks()
        cells = cells_by_line.flatten()
        cell_dates = cells.field("date").to_numpy(zero_copy_only=False)
        dates, column_indices = np.unique(cell_dates, return_inverse=True)
        self._check_size(lines, len(lines) * (_CELLS_PER_LINE + len(dates)))

        amounts = np.full((len(lines), len(dates)), self.fill, float)
        amounts[pc.list_parent_indices(cells_by_line), column_indices] = cells.field(
            "fraction"
        )
        frames = [
            lines.select(keys).to_pandas(),
            pd.DataFrame(amounts, columns=dates.astype(str)),
        ]
        pivot = pd.concat(frames, axis=1)
        return (
            pivot
            if self.shows_works
            else pivot[~pivot["is_work"]].reset_index(drop=True)
        )

    def _check_size(self, lines: pa.Table | pa.RecordBatch, n_cells: int) -> None:
        if n_cells > self.max_cells:
            raise PivotTooLarge(
                f"The pivot {self._label(lines)} takes more room than {self.max_cells} cells;"
                " ask for smaller pages or batches, or raise max_cells"
            )

    def _label(self, lines: pa.Table | pa.RecordBatch) -> dict:
        return {name: lines[name][0].as_py() for name in self.labels}
