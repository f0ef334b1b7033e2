"""Reshape long-format cells into wide pivots, dense series and month sheets.

Cells are aggregated into sparse lines once, and both the dates and the rows of a pivot are derived
from those. Lines are expanded to columns only in the final projection, and array lengths are
bounded by the number of calendar days.
"""

import datetime
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siteledger.functions.arrays import constant_array, scatter_to_slots, sorted_set
from siteledger.model import SITE_DAY_KEYS, PIVOT_KEYS, SITE_LINE_KEYS
from siteledger.operators.facts import (
    filter_complete_rows,
    aggregate_cells_by_line,
    aggregate_mean_cells,
    reorder_for_compression,
)
from siteledger.operators.pivot_frames import Analysis, PivotAnalysis
from siteledger.plans.joins import splittable_join
from siteledger.plans.ranking import top_n_per_group
from siteledger.plans.scratch import materialize
from siteledger.plans.vocabulary import collect_sorted

DAY_COLUMNS = tuple(f"d{day:02}" for day in range(1, 32))

_MAX_WIDTH_SETTING = "spark.sql.pivotMaxValues"
_LINES_PER_TASK = 100_000
_SITE_KEYS = ("object_id", *PIVOT_KEYS)


@dataclass(frozen=True)
class Pivots:
    """A collection of pivots stored as a single long-format table.

    ``all_cells`` contains the ``labels`` that identify each pivot, the pivot keys, ``date`` and
    ``fraction``. Use `cells`, `apply` or `jobs.sheets.write_sheets` for bulk processing, and
    `pivot` or iteration to inspect individual pivots.
    """

    all_cells: DataFrame
    labels: Sequence[str]
    shows_works: bool = True

    @property
    def cells(self) -> DataFrame:
        """The cells of the visible lines, in long format."""
        return self._shown(self.all_cells)

    def resources_only(self) -> "Pivots":
        """Return the same pivots with work lines hidden and date columns unchanged."""
        return replace(self, shows_works=False)

    def wide(
        self, dates: Sequence[datetime.date] | None = None, fill: float | None = None
    ) -> DataFrame:
        """Return all pivots as one sorted table: labels, keys and a ``yyyy-MM-dd`` column per date.

        Passing ``dates`` sets the date columns and filters the scans; lines with no cell on any of
        those dates are omitted. Empty cells are filled with ``fill``.
        """
        keys = self.keys()
        if dates is None:
            lines = materialize(_build_sparse_lines(self.all_cells, keys))
            dates = _collect_distinct_dates(lines)
        else:
            dates = sorted(set(dates))
            lines = _build_sparse_lines(
                self.all_cells.where(F.col("date").isin(dates)), keys
            )
        sorted_lines = self._shown(lines).orderBy(*keys)
        wide_df = _expand_to_columns(
            sorted_lines, keys, _cell_column_indices(dates), list(map(str, dates))
        )
        return wide_df if fill is None else wide_df.fillna(float(fill))

    def pivot(self, fill: float | None = None, **label: int) -> DataFrame:
        """Return one pivot with only its own dates, for example ``pivot(object_id=3, page=0)``."""
        if set(label) != set(self.labels):
            raise ValueError(f"A pivot is chosen by {', '.join(self.labels)}")
        return replace(
            self, all_cells=_filter_by_label(self.all_cells, label), labels=()
        ).wide(fill=fill)

    def apply(
        self,
        analysis: Analysis,
        columns: StructType | str,
        fill: float | None = None,
        max_cells: int = 50_000_000,
    ) -> DataFrame:
        """Run ``analysis`` on every non-empty pivot, in parallel on the executors.

        The function receives the same data that iteration yields, as a pandas DataFrame: the sorted
        lines, with a ``yyyy-MM-dd`` column for each of the pivot's dates and ``fill`` or NaN in
        empty cells. It must return a DataFrame with the schema ``columns`` and any number of rows.
        The pivot's label columns are prepended to the result.

        The number of Spark jobs does not depend on the number of pivots. Exceptions propagate to
        the caller with the pivot's label attached. Each pivot is loaded fully into memory, so one
        whose estimated size exceeds ``max_cells`` cells raises before it can exhaust task memory.
        """
        columns = StructType.fromDDL(columns) if isinstance(columns, str) else columns
        pivot_analysis = PivotAnalysis(
            analysis, columns, self.labels, self.shows_works, fill, max_cells
        )
        return pivot_analysis.over(_build_sparse_lines(self.all_cells, self.keys()))

    def split_by(self, column: str) -> "Pivots":
        """Split each pivot by the values of a line column, which becomes an additional label."""
        return replace(self, labels=(*self.labels, column))

    def series(self) -> DataFrame:
        """Return each visible line with its own ascending ``dates`` and corresponding ``cells``."""
        lines = _build_sparse_lines(self.cells, self.keys())
        series_columns = [
            F.col("cells.date").alias("dates"),
            F.col("cells.fraction").alias("cells"),
        ]
        return lines.select(*self.keys(), *series_columns)

    def keys(self) -> list[str]:
        """Return the columns that identify a line, including the labels."""
        return [
            name for name in self.all_cells.columns if name not in ("date", "fraction")
        ]

    def lines_and_dates(
        self, extra_days: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the visible lines with their ``cells``, and the ascending ``dates`` of each pivot.

        The cells are computed once for both results. ``extra_days`` contains label columns and a
        ``date`` to include in that pivot even if it has no cell on that date.
        """
        lines = materialize(_build_sparse_lines(self.all_cells, self.keys()))
        days = lines.select(*self.labels, F.explode("cells.date").alias("date"))
        days = (days if extra_days is None else days.unionByName(extra_days)).distinct()
        return self._shown(lines), days.groupBy(*self.labels).agg(
            sorted_set("date").alias("dates")
        )

    def __iter__(self) -> Iterator[tuple[dict[str, int], DataFrame]]:
        """Yield ``(label, pivot)`` pairs in label order.

        All lines are materialized once, sorted by label, so reading a pivot takes one pruned scan.
        Small pivots are sorted in a single task to avoid a shuffle.
        """
        lines, pivot_dates = self.lines_and_dates()
        lines = materialize(lines.orderBy(*self.keys()))
        keys = [key for key in self.keys() if key not in self.labels]
        line_counts = lines.groupBy(*self.labels).count()
        for row in (
            pivot_dates.join(line_counts, list(self.labels))
            .orderBy(*self.labels)
            .toLocalIterator()
        ):
            label = {name: row[name] for name in self.labels}
            dates = row["dates"]
            pivot_lines = _filter_by_label(lines, label)
            pivot_lines = (
                pivot_lines.coalesce(1)
                if row["count"] <= _LINES_PER_TASK
                else pivot_lines
            ).orderBy(*keys)
            yield label, _expand_to_columns(
                pivot_lines, keys, _cell_column_indices(dates), list(map(str, dates))
            )

    def _shown(self, df: DataFrame) -> DataFrame:
        return df if self.shows_works else df.where(~F.col("is_work"))


def pivot_rows(
    df: DataFrame,
    fill: float | None = None,
    dates: Sequence[datetime.date] | None = None,
) -> DataFrame:
    """Pivot fact view rows that have ``is_work``. Lines of sites with the same name are merged."""
    return Pivots(aggregate_mean_cells(df, PIVOT_KEYS), ()).wide(dates, fill)


def build_resource_series(df: DataFrame) -> DataFrame:
    """Build a dense series for each resource line in each site's schedule rows.

    ``dates`` contains all dates of the site's pivot, and gaps in ``fractions`` are zero-filled.
    Work cells contribute only their dates, which keeps work names out of the shuffles.
    """
    is_work = F.col("is_work")
    work_days = filter_complete_rows(df.where(is_work)).select(*SITE_DAY_KEYS)
    lines, dates = (
        _build_site_pivots(df.where(~is_work))
        .resources_only()
        .lines_and_dates(work_days)
    )
    zero_filled = F.transform(dense_cells(), lambda cell: F.coalesce(cell, F.lit(0.0)))
    lines_with_dates = splittable_join(lines, dates, "object_id")
    return lines_with_dates.select(
        *SITE_LINE_KEYS, "dates", zero_filled.alias("fractions")
    )


def build_previews(df: DataFrame, n_lines: int = 5) -> DataFrame:
    """Return the first ``n_lines`` of each site's sorted pivot, with a ``cells`` entry per date."""
    lines, dates = _build_site_pivots(df).lines_and_dates()
    top_lines = top_n_per_group(lines, ["object_id"], PIVOT_KEYS, n_lines).join(
        dates, "object_id"
    )
    return top_lines.select(
        "object_id", "position", *PIVOT_KEYS, dense_cells().alias("cells")
    )


def build_month_cells(df: DataFrame) -> DataFrame:
    """Aggregate each site's schedule rows into cells with a ``month`` column.

    The output is range-partitioned by month and site, so the cells can be grouped into monthly
    lines, and written as a small number of files per month, without another shuffle.
    """
    with_month = reorder_for_compression(filter_complete_rows(df)).withColumn(
        "month", F.trunc("date", "MM")
    )
    partitioned = with_month.repartitionByRange("month", "object_id", "name")
    cells = aggregate_mean_cells(partitioned, ["month", *_SITE_KEYS])
    return cells.select(*_SITE_KEYS, "date", "fraction", "month")


def build_month_sheets(df: DataFrame) -> DataFrame:
    """Return one row per site, ``month`` and line, with the cells in ``d01`` to ``d31``.

    The output is range-partitioned by month and site, as in `build_month_cells`.
    """
    keys = ["object_id", "month", *PIVOT_KEYS]
    cells = build_month_cells(df)
    slots = F.transform("cells.date", lambda date: F.dayofmonth(date))
    return _expand_to_columns(
        _build_sparse_lines(cells, keys), keys, slots, DAY_COLUMNS
    )


def dense_cells() -> Column:
    """Expand a line's sparse ``cells`` to one amount, or null, per entry in the pivot's ``dates``."""
    slots = F.transform(
        "cells.date", lambda date: F.array_position("dates", date).cast("int")
    )
    pad_length = F.size("dates") - F.array_position(
        "dates", F.element_at("cells.date", -1)
    ).cast("int")
    return F.concat(
        _scatter_cells(slots), F.array_repeat(F.lit(None).cast("double"), pad_length)
    )


def _build_site_pivots(df: DataFrame) -> Pivots:
    return Pivots(aggregate_cells_by_line(df, _SITE_KEYS), ["object_id"])


def _filter_by_label(df: DataFrame, label: dict[str, int]) -> DataFrame:
    for name, value in label.items():
        df = df.where(F.col(name) == value)
    return df.drop(*label)


def _build_sparse_lines(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    sorted_cells = F.sort_array(F.collect_list(F.struct("date", "fraction")))
    return cells.groupBy(*keys).agg(sorted_cells.alias("cells"))


def _collect_distinct_dates(lines: DataFrame) -> list[datetime.date]:
    """Collect the distinct dates, ascending. Raise if they exceed the session's max pivot width."""
    limit = int(lines.sparkSession.conf.get(_MAX_WIDTH_SETTING))
    dates = collect_sorted(lines.select(F.explode("cells.date")).distinct(), limit)
    if dates is None:
        raise ValueError(
            f"A pivot of over {limit} dates; name the dates wanted or raise {_MAX_WIDTH_SETTING}"
        )
    return [date for (date,) in dates]


def _cell_column_indices(dates: Sequence[datetime.date]) -> Column:
    """Return the 1-based column index of each cell in a line, looked up by epoch day.

    The lookup uses a small collision-free modulus, so an outlier date does not inflate the table.
    """
    epoch_days = [(date - datetime.date(1970, 1, 1)).days for date in dates]
    modulus = len(epoch_days) or 1
    while len({day % modulus for day in epoch_days}) < len(epoch_days):
        modulus += 1 + modulus // 8
    slots = [0] * modulus
    for slot, day in enumerate(epoch_days, 1):
        slots[day % modulus] = slot
    lookup = constant_array(slots, "int")
    return F.transform(
        "cells.date", lambda date: lookup[F.pmod(F.unix_date(date), F.lit(modulus))]
    )


def _scatter_cells(slots: Column) -> Column:
    return scatter_to_slots(slots, F.col("cells.fraction"))


def _expand_to_columns(
    lines: DataFrame, keys: Sequence[str], slots: Column, names: Sequence[str]
) -> DataFrame:
    columns = [f"get(_row, {index}) AS `{name}`" for index, name in enumerate(names)]
    return lines.withColumn("_row", _scatter_cells(slots)).selectExpr(*keys, *columns)
