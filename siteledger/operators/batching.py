"""Split sites into batches and paginate their history on date boundaries.

Batches and pages are row labels, so a single query plan covers all of them. ``key`` names the
column that identifies a schedule: ``object_id``, or ``batch_id`` when sites share a schedule.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteledger.model import BIGINT, FACT_COLUMNS, NO_LIMIT, schema
from siteledger.plans.joins import interval_join, splittable_join
from siteledger.plans.ranking import with_global_row_number, top_n_per_group
from siteledger.sources.tables import create_local_dataframe


def validate_size(size: int, label: str) -> None:
    """Raise ``ValueError`` if a page size or batch size is neither positive nor `NO_LIMIT`."""
    if size < 1 and size != NO_LIMIT:
        raise ValueError(
            f"The {label} must be positive, or {NO_LIMIT} for no limit; got {size}"
        )


def batch_sites(sites: DataFrame, batch_size: int) -> DataFrame:
    """Batch distinct ``object_id`` values in ascending order; ``batch_id`` is the first id."""
    validate_size(batch_size, "batch size")
    if batch_size == NO_LIMIT:
        min_id = sites.agg(F.min("object_id")).first()[0]
        return sites.select("object_id", F.lit(min_id).cast("bigint").alias("batch_id"))
    batch_window = Window.partitionBy(F.floor(F.col("_number") / batch_size))
    return with_global_row_number(
        sites.select("object_id"), "object_id", "_number"
    ).select("object_id", F.min("object_id").over(batch_window).alias("batch_id"))


def batch_listed_sites(
    spark: SparkSession, object_ids: Sequence[int], batch_size: int
) -> DataFrame:
    """Deduplicate ``object_ids`` and split them into batches, preserving input order."""
    validate_size(batch_size, "batch size")
    ids = list(dict.fromkeys(object_ids))
    size = len(ids) if batch_size == NO_LIMIT else batch_size
    rows = [
        (object_id, ids[index - index % size]) for index, object_id in enumerate(ids)
    ]
    return create_local_dataframe(
        spark, rows, schema(object_id=BIGINT, batch_id=BIGINT)
    )


def get_work_date_ranges(works: DataFrame, key: str = "object_id") -> DataFrame:
    """Return each schedule's first and last work date as ``from_date`` and ``to_date``."""
    return works.groupBy(key).agg(
        F.min("date").alias("from_date"), F.max("date").alias("to_date")
    )


def paginate_by_date(
    works: DataFrame, page_size: int, key: str = "object_id"
) -> DataFrame:
    """Group each schedule's work dates, in order, into pages of fewer than ``page_size`` rows.

    Dates are never split, so a date with ``page_size`` rows or more gets its own page. Returns one
    row per ``page``, spanning ``from_date`` to the day before the next page (``to_date``). Pages
    cover the work date range without gaps, so no resource row falls between two pages.

    A page's end depends on its start, which a window function cannot express. Pagination instead
    folds over the daily row counts, an array bounded by the number of calendar days.
    """
    return paginate_daily_counts(
        works.select(key, "date", F.lit(1).alias("n_rows")), page_size, key
    )


def paginate_daily_counts(
    counts: DataFrame, page_size: int, key: str = "object_id"
) -> DataFrame:
    """Paginate like `paginate_by_date`, using pre-aggregated row counts in ``n_rows``."""
    validate_size(page_size, "page size")
    dated = counts.where(F.col("date").isNotNull())
    if page_size == NO_LIMIT:
        return get_work_date_ranges(dated, key).select(
            key, F.lit(0).alias("page"), "from_date", "to_date"
        )
    daily_counts = F.sort_array(F.collect_list(F.struct("date", "n_rows")))
    schedules = (
        dated.groupBy(key, "date")
        .agg(F.sum("n_rows").alias("n_rows"))
        .groupBy(key)
        .agg(
            _page_starts(daily_counts, page_size).alias("starts"),
            F.max("date").alias("last_date"),
        )
    )
    pages = schedules.select("*", F.posexplode("starts").alias("page", "from_date"))
    page_end = F.date_sub(F.get("starts", F.col("page") + 1), 1)
    return pages.select(
        key, "page", "from_date", F.coalesce(page_end, "last_date").alias("to_date")
    )


def get_earliest_work_rows(
    works: DataFrame, limit: int, key: str = "object_id"
) -> DataFrame:
    """Return each schedule's earliest ``limit`` dated rows, breaking ties on the other columns.

    Cumulative daily counts prune dates beyond the limit, so only the remaining rows are ranked.
    """
    rows_before = F.sum("count").over(Window.partitionBy(key).orderBy("date")) - F.col(
        "count"
    )
    daily_counts = works.where(F.col("date").isNotNull()).groupBy(key, "date").count()
    candidate_dates = daily_counts.withColumn("before", rows_before).where(
        F.col("before") < limit
    )
    candidate_rows = interval_join(
        works, get_work_date_ranges(candidate_dates, key), key
    )
    order = ["date", *[column for column in FACT_COLUMNS if column != "date"]]
    return top_n_per_group(candidate_rows, [key], order, limit).select(*works.columns)


def get_first_page_rows(
    works: DataFrame, page_size: int, key: str = "object_id"
) -> DataFrame:
    """Return `get_earliest_work_rows`, dropping the last date only when the rows fill the page.

    Short schedules are returned in full and no date is split. The first date is always kept.
    """
    pages = paginate_by_date(works, page_size, key)
    return interval_join(works, pages.where(F.col("page") == 0), key).select(
        *works.columns
    )


def drop_last_date(works: DataFrame, key: str = "object_id") -> DataFrame:
    """Keep the rows before each schedule's latest date, which may still be receiving reports."""
    return (
        splittable_join(works, get_work_date_ranges(works, key), key)
        .where(F.col("date") < F.col("to_date"))
        .select(*works.columns)
    )


def _page_starts(daily_counts: Column, page_size: int) -> Column:
    def build_state(starts: Column, row_count: Column) -> Column:
        return F.struct(starts.alias("starts"), row_count.alias("used"))

    def add_day(acc: Column, day: Column) -> Column:
        row_count = acc["used"] + day["n_rows"]
        next_page = build_state(
            F.array_append(acc["starts"], day["date"]), day["n_rows"]
        )
        return F.when(row_count >= page_size, next_page).otherwise(
            build_state(acc["starts"], row_count)
        )

    # Initialise the accumulator as a full page so that the first date starts page 0.
    initial_state = build_state(
        F.array().cast("array<date>"), F.lit(page_size).cast("bigint")
    )
    return F.aggregate(daily_counts, initial_state, add_day, lambda acc: acc["starts"])
