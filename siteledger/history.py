"""Stateless API for planners to query site history."""

import datetime
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from siteledger.jobs.miss_log import log_misses
from siteledger.model import (
    DEFAULT_PAGE_SIZE,
    FACT_VIEWS,
    HISTORY_START,
    AnyLevel,
    CustomLevel,
    Level,
    resolve_level,
)
from siteledger.operators import (
    batching,
    catalogue,
    coverage,
    pulls,
    selection,
    validation,
)
from siteledger.operators.facts import count_day_sets, filter_by_names, filter_by_sites
from siteledger.operators.pivot import Pivots
from siteledger.operators.schedules import build_schedules
from siteledger.plans.scratch import materialize, materialize_with_count
from siteledger.sources.sql import run_select
from siteledger.sources.tables import Tables
from siteledger.warehouse.facts import SiteFacts
from siteledger.warehouse.pull_index import PullIndex
from siteledger.warehouse.site_index import SiteIndex
from siteledger.warehouse.table_functions import build_table_functions
from siteledger.warehouse.upkeep import Warehouse

#: Maximum number of matched site ids to push down as a scan filter when there is no warehouse.
_MAX_LISTED_SITES = 500


class NoSitesFound(UserWarning):
    """Warning issued when a search matches no sites and returns empty schedules."""


@dataclass(frozen=True)
class SiteHistory:
    """Query schedules, pulls and names for the sites in ``tables``. Schedules begin on ``start``.

    The schedule methods share two arguments, each of which may be `NO_LIMIT`. ``page_size``
    paginates a schedule on day boundaries, with fewer than that many work rows per page.
    ``batch_size`` is the number of sites that share one schedule, and therefore one date range.

    Searches filter sites. The resulting schedules include all works and resources of those sites,
    not only the ones searched for.

    ``facts`` and the two indexes come from a `Warehouse`. When set, queries read only the relevant
    data; otherwise they scan ``tables``. The results are the same either way.
    """

    tables: Tables
    start: datetime.date = HISTORY_START
    facts: SiteFacts | None = None
    site_index: SiteIndex | None = None
    pull_index: PullIndex | None = None

    @classmethod
    def from_parquet(
        cls, spark: SparkSession, folder: str, views: str | None = None
    ) -> Self:
        """Open the history stored as ``<folder>/<table>.parquet``.

        ``views`` overrides the fact views with a warehouse, or a folder of built or merged views.
        """
        tables = Tables.from_parquet(spark, folder)
        if views and Warehouse(spark, views).facts.exists():
            return cls.from_warehouse(spark, views, tables)
        return cls(tables.with_views_in(views) if views else tables)

    @classmethod
    def from_warehouse(
        cls, spark: SparkSession, folder: str, tables: Tables | None = None
    ) -> Self:
        """Open the `Warehouse` in ``folder`` to serve searches, schedules and pulls.

        The base ``tables`` are needed only for listing names, for custom levels and in `select`.
        """
        warehouse = Warehouse(spark, folder)
        views = dict(zip(FACT_VIEWS, warehouse.facts.views()))
        return cls(
            tables.with_frames(**views) if tables else Tables.from_frames(spark, views),
            facts=warehouse.facts,
            site_index=warehouse.sites if warehouse.sites.exists() else None,
            pull_index=warehouse.pulls if warehouse.pulls.exists() else None,
        )

    def since(self, start: datetime.date) -> Self:
        """Return a copy whose schedules begin on ``start``. A warehouse prunes earlier periods.

        Searches and pulls still match against the full history.
        """
        return replace(self, start=start)

    def schedules_of(
        self,
        object_ids: Sequence[int],
        page_size: int = DEFAULT_PAGE_SIZE,
        batch_size: int = 1,
    ) -> Pivots:
        """Return schedules for the given sites, batched in input order."""
        if len(object_ids) == 0:
            raise ValueError("List at least one site")
        batches = None
        if batch_size != 1:
            batches = batching.batch_listed_sites(
                self.tables.spark, object_ids, batch_size
            )
        if self.facts:
            views = self.facts.views_of(object_ids, self.start)
        else:
            views = (
                filter_by_sites(view, object_ids) for view in self.tables.fact_views()
            )
        return build_schedules(*views, batches, page_size, self.start)

    def all_schedules(
        self, page_size: int = DEFAULT_PAGE_SIZE, batch_size: int = 1
    ) -> Pivots:
        """Return schedules for all registered sites."""
        sites = self.tables.building_objects.select("id").toDF("object_id")
        views = self.facts.views(self.start) if self.facts else self.tables.fact_views()
        return self._schedules(views, sites, page_size, batch_size)

    def search_by_ids(
        self,
        work_ids: Sequence[int],
        resource_ids: Sequence[int] = (),
        level: AnyLevel = Level.GRANULARY,
        page_size: int = DEFAULT_PAGE_SIZE,
        batch_size: int = 1,
    ) -> Pivots:
        """Return schedules for sites that reported any of the given works or resources.

        ``work_ids`` are catalogue ids at ``level``. Warns with `NoSitesFound` if no site matches.
        """
        if len(work_ids) == 0:
            raise ValueError("List at least one work id")
        if self.site_index and not isinstance(level, CustomLevel):
            sites = self.site_index.sites_by_ids(work_ids, resource_ids, level)
        else:
            sites = selection.sites_by_ids(self.tables, work_ids, resource_ids, level)
        return self._schedules_of_found(sites, page_size, batch_size)

    def search_by_names(
        self,
        works: Sequence[str] = (),
        resources: Sequence[str] = (),
        level: AnyLevel = Level.GRANULARY,
        require_both: bool = False,
        page_size: int = DEFAULT_PAGE_SIZE,
        batch_size: int = 1,
    ) -> Pivots:
        """Return schedules for sites that reported any of the named works or resources.

        With ``require_both``, a site must match at least one of each. Names match exactly, and
        unknown names are ignored. Warns with `NoSitesFound` if no site matches.
        """
        if self.site_index and not isinstance(level, CustomLevel):
            sites = self.site_index.sites_by_names(
                works, resources, level, require_both
            )
        else:
            sites = selection.sites_by_names(
                self.tables, works, resources, level, require_both
            )
        return self._schedules_of_found(sites, page_size, batch_size)

    def pull_schedules(
        self,
        work_pulls: DataFrame | Sequence[Sequence[str]],
        resources: Sequence[str] = (),
        level: AnyLevel = Level.GRANULARY,
        log_path: str | None = None,
        anchored: bool = False,
        separate_sites: bool = False,
    ) -> Pivots:
        """Return the days that exactly match each pull's works, and resource usage from then on.

        ``work_pulls`` is a list of lists of work names at ``level``, and ``resources`` filters the
        resources returned. ``work_pulls`` may also be a table like ``pulls``, where each row sets
        its own level and resources. Pulls with no exact match are logged to ``log_path``, if set.

        By default, each resource row appears on its own date. With ``anchored``, each matching day
        instead shows the mean of the resource rows on or after that day.
        """
        inputs = self._pulled(
            work_pulls, resources, level, log_path, later_resources=True
        )
        build = pulls.anchored_pull_schedules if anchored else pulls.pull_schedules
        return build(*inputs, separate_sites)

    def validated_days(
        self,
        work_pulls: DataFrame | Sequence[Sequence[str]],
        resources: Sequence[str] = (),
        level: Level | str = Level.GRANULARY,
        log_path: str | None = None,
    ) -> Pivots:
        """Return daily totals by site and work for each pull's validated days.

        A validated day is an exact match on which every work in the pull made progress and nothing
        else contributed to the total. See `pull_schedules` for the arguments.
        """
        inputs = self._pulled(
            work_pulls, resources, Level(level), log_path, later_resources=False
        )
        totals = validation.compute_validated_totals(*inputs)
        return Pivots(totals.withColumnRenamed("total", "fraction"), ["pull_id"])

    def covering_days(
        self,
        work_pulls: DataFrame | Sequence[Sequence[str]],
        level: Level | str = Level.GRANULARY,
    ) -> DataFrame:
        """Return the site days that include all works of each pull, with extras in ``other_works``.

        This method, `explain_misses` and `nearest_sets` accept pulls as in `pull_schedules`.
        """
        pulls_df = self._pull_table(work_pulls, level)
        if self.pull_index:
            return self.pull_index.covering_days(pulls_df)
        return coverage.covering_days(self.tables.works_names_mv, pulls_df)

    def explain_misses(
        self,
        work_pulls: DataFrame | Sequence[Sequence[str]],
        level: Level | str = Level.GRANULARY,
    ) -> DataFrame:
        """Return a ``reason`` for each pull that has no exactly matching day."""
        return coverage.explain_misses_from_counts(
            self._set_counts(), self._pull_table(work_pulls, level)
        )

    def nearest_sets(
        self,
        work_pulls: DataFrame | Sequence[Sequence[str]],
        level: Level | str = Level.GRANULARY,
        count: int = 3,
    ) -> DataFrame:
        """Return the ``count`` observed daily work sets most similar to each pull."""
        pulls_df = self._pull_table(work_pulls, level)
        return coverage.find_nearest_sets_from_counts(
            self._set_counts(), pulls_df, count
        )

    def work_names(self, level: AnyLevel = Level.GRANULARY) -> DataFrame:
        """Return the distinct catalogue work names at ``level``."""
        return catalogue.work_names(self.tables, level)

    def resource_names(self, resource_type: str = "granulary") -> DataFrame:
        """Return the distinct names in the resource catalogue."""
        return catalogue.resource_names(self.tables.basic_resources, resource_type)

    def name_mapping(self) -> DataFrame:
        """Return the mapping from raw work names to the three levels."""
        return catalogue.name_mapping(self.tables)

    def select(
        self, statement: str, parameters: Mapping | Sequence | None = None
    ) -> DataFrame:
        """Run a SELECT over the tables, binding ``parameters`` to ``:name`` or ``?`` markers.

        The statement may call the table functions ``exact_days(works, level)``,
        ``schedule_cells(site)``, ``work_cells(level)`` and ``sites_reporting(item, level)``,
        including in LATERAL joins. On a warehouse, ``exact_days`` and ``sites_reporting`` read only
        the indexes. A single constant site or date, passed as an argument or used in a WHERE clause
        on a view, prunes the scan to the matching shard or period.
        """
        functions = build_table_functions(self.facts, self.site_index, self.pull_index)
        return run_select(self.tables, statement, parameters, self.start, functions)

    def _pull_table(
        self, work_pulls: DataFrame | Sequence[Sequence[str]], level: Level | str
    ) -> DataFrame:
        if isinstance(work_pulls, DataFrame):
            return work_pulls
        return pulls.create_pull_table(
            self.tables.spark, work_pulls, level=Level(level)
        )

    def _set_counts(self) -> DataFrame:
        if self.pull_index:
            return self.pull_index.set_counts()
        return count_day_sets(self.tables.works_names_mv)

    def _schedules_of_found(
        self, sites: DataFrame, page_size: int, batch_size: int
    ) -> Pivots:
        """Build schedules for matched sites, counted eagerly to plan the scan and warn if empty."""
        sites, n_sites = materialize_with_count(sites)
        if n_sites == 0:
            warnings.warn("No site matches the search", NoSitesFound, stacklevel=3)
        views = self.tables.fact_views()
        if self.facts:
            views = self.facts.views_around(sites, self.start)
        elif n_sites <= _MAX_LISTED_SITES:
            # There are no shards to prune, but id filters push down to file and database sources.
            object_ids = [site.object_id for site in sites.collect()]
            views = [filter_by_sites(view, object_ids) for view in views]
        return self._schedules(views, sites, page_size, batch_size)

    def _schedules(
        self,
        views: Sequence[DataFrame],
        sites: DataFrame,
        page_size: int,
        batch_size: int,
    ) -> Pivots:
        if batch_size != 1:
            sites = batching.batch_sites(sites, batch_size)
        return build_schedules(*views, sites, page_size, self.start)

    def _pulled(
        self,
        work_pulls: DataFrame | Sequence[Sequence[str]],
        resources: Sequence[str],
        level: AnyLevel,
        log_path: str | None,
        later_resources: bool,
    ) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        """Return both fact views, the pull table and the materialized exact-match days.

        Unmatched pulls are logged to ``log_path``, if set.
        """
        if isinstance(work_pulls, DataFrame):
            if len(resources) > 0:
                raise ValueError("A table of pulls lists its resources in its own rows")
            levels_by_column = {
                lvl.column: lvl for lvl in (*Level, resolve_level(level))
            }
            pulls_df = work_pulls
            levels = list(levels_by_column.values())
        else:
            pulls_df = pulls.create_pull_table(
                self.tables.spark, work_pulls, resources, level
            )
            levels = (resolve_level(level),)
        if self.pull_index and not isinstance(level, CustomLevel):
            exact_days = materialize(self.pull_index.exact_days(pulls_df))
        else:
            exact_days = materialize(
                pulls.exact_days(self.tables.works_names_mv, pulls_df, levels)
            )
        if log_path is not None:
            log_misses(pulls.find_unmatched_pulls(pulls_df, exact_days), log_path)
        if self.facts:
            work_view, resource_view = self.facts.views_around_days(
                exact_days, later_resources
            )
        else:
            work_view, resource_view = self.tables.fact_views()
        if len(resources) > 0:
            # All pulls share the same resource list, so the filter can be pushed down to the scan.
            resource_view = filter_by_names(resource_view, resources)
        return work_view, resource_view, pulls_df, exact_days
