"""Site schedules: all work rows of a site, plus the resource rows within its work date range."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.model import SITE_DAY_KEYS, HISTORY_START, NO_LIMIT, PIVOT_KEYS
from siteledger.operators.batching import paginate_daily_counts, get_work_date_ranges
from siteledger.operators.facts import (
    union_views,
    aggregate_cells_by_line,
    reorder_for_compression,
    since,
)
from siteledger.operators.pivot import Pivots
from siteledger.plans.joins import broadcast_if_small, interval_join, splittable_join
from siteledger.plans.scratch import materialize_with_count

#: Up to this many sites, each batch's pages are replicated per site to avoid a fact table join.
_SMALL_SITE_COUNT_THRESHOLD = 5000


def get_schedule_rows(
    works: DataFrame,
    resources: DataFrame,
    sites: DataFrame | None = None,
    page_size: int = NO_LIMIT,
    start: datetime.date = HISTORY_START,
) -> DataFrame:
    """Return the fact rows for the schedules of ``sites``, or of all sites if it is None.

    ``sites`` must have distinct ``object_id`` values. If it also has a ``batch_id``, sites in the
    same batch share a work date range and pagination. The result includes ``is_work`` and the
    columns from `get_schedule_label_columns`. Duplicate and incomplete rows are kept, and count
    towards ranges and pages.

    Sites, batches and pages are resolved up front from daily counts. A single interval join then
    filters and labels the fact rows. With many batched sites, the fact rows are joined to their
    batch first, to avoid replicating its pages for every site.
    """
    label_columns = get_schedule_label_columns(sites, page_size)
    works = since(works, start)
    resources = since(resources, start)
    if sites is None and page_size == NO_LIMIT:
        resources_in_range = interval_join(
            resources, get_work_date_ranges(works), "object_id", measure=True
        )
        return union_views(works, resources_in_range)
    daily_counts = works.groupBy(*SITE_DAY_KEYS).agg(F.count("*").alias("n_rows"))
    facts = union_views(works, resources)
    join_key = "object_id"
    if "batch_id" in label_columns:
        batches, n_sites = materialize_with_count(sites.select("object_id", "batch_id"))
        intervals = paginate_daily_counts(
            daily_counts.join(batches, "object_id"), page_size, "batch_id"
        )
        if n_sites <= _SMALL_SITE_COUNT_THRESHOLD:
            intervals = splittable_join(batches, intervals, "batch_id")
        else:
            facts = facts.join(broadcast_if_small(batches), "object_id")
            join_key = "batch_id"
    else:
        selected_counts = (
            daily_counts
            if sites is None
            else daily_counts.join(sites, "object_id", "left_semi")
        )
        intervals = paginate_daily_counts(selected_counts, page_size)
    labelled = interval_join(
        reorder_for_compression(facts), intervals, join_key, measure=True
    )
    return labelled.select(
        *dict.fromkeys(["object_id", *facts.columns, *label_columns])
    )


def get_schedule_label_columns(
    sites: DataFrame | None, page_size: int
) -> tuple[str, ...]:
    """Return the columns that identify a pivot: the site or batch, plus the page if paginated."""
    key = (
        "batch_id" if sites is not None and "batch_id" in sites.columns else "object_id"
    )
    return (key,) if page_size == NO_LIMIT else (key, "page")


def build_schedules(
    works: DataFrame,
    resources: DataFrame,
    sites: DataFrame | None = None,
    page_size: int = NO_LIMIT,
    start: datetime.date = HISTORY_START,
) -> Pivots:
    """Build pivots from `get_schedule_rows`. Each cell averages its rows, including duplicates."""
    label_columns = get_schedule_label_columns(sites, page_size)
    schedule_rows = get_schedule_rows(works, resources, sites, page_size, start)
    return Pivots(
        aggregate_cells_by_line(schedule_rows, [*label_columns, *PIVOT_KEYS]),
        label_columns,
    )


def summarize_pages(paged_rows: DataFrame) -> DataFrame:
    """Return the first and last work date and the row counts for each site and page."""
    work_date = F.when(F.col("is_work"), F.col("date"))
    return paged_rows.groupBy("object_id", "page").agg(
        F.min(work_date).alias("first_date"),
        F.max(work_date).alias("last_date"),
        F.count_if("is_work").alias("work_rows"),
        F.count_if(~F.col("is_work")).alias("resource_rows"),
    )
