"""Write repaired copies of the fact views by imputing missing names or merging duplicate sites."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteledger.functions.arrays import sorted_set
from siteledger.model import FACT_COLUMNS, FACT_VIEWS, HISTORY_START
from siteledger.models.name_classifier import NameClassifier, get_labelled_works
from siteledger.operators.facts import union_views
from siteledger.plans.joins import splittable_join
from siteledger.plans.scratch import materialize
from siteledger.sources.publishing import publish, publish_table
from siteledger.sources.tables import Tables


def fill_granulary_names(tables: Tables, folder: str) -> DataFrame:
    """Write the full work view to ``folder``, with missing granulary names imputed.

    The classifier is trained on all labelled works, and ``name_was_missing`` flags the rows that
    needed a prediction. Returns counts by site and name from the written table: rows that were
    missing a granulary name, and how many of them are now valid pivot input.
    """
    view = tables.works_names_mv
    is_missing = F.isnull("granulary_name")
    classifier = NameClassifier.fit(get_labelled_works(tables).dropna())
    unlabelled = view.where(is_missing)
    predictions = classifier.predict(unlabelled.select("name").dropna().distinct())
    imputed = splittable_join(unlabelled, predictions, "name", "left").withColumn(
        "granulary_name", F.col("predicted")
    )
    repaired_view = publish_table(
        view.where(~is_missing)
        .withColumn("name_was_missing", F.lit(False))
        .union(imputed.select(*view.columns, F.lit(True))),
        folder,
    )
    is_valid = ~F.greatest(*map(F.isnull, FACT_COLUMNS)) & (
        F.col("date") >= HISTORY_START
    )
    return (
        repaired_view.where("name_was_missing")
        .groupBy(
            "object_id",
            "name",
            "processed_name",
            F.col("granulary_name").alias("predicted"),
        )
        .agg(F.count("*").alias("n_missing"), F.count_if(is_valid).alias("n_recovered"))
    )


def merge_sites(tables: Tables, folder: str) -> DataFrame:
    """Deduplicate sites by name, using the smallest id as the canonical id.

    Writes both merged views to ``folder`` for `Tables.with_views_in`, plus ``site_ids.parquet``,
    which maps each ``object_id`` to its ``site_id``. If several ids of a site report the same line
    item on the same date, only the smallest id's rows are kept. Returns each site's merged ids,
    dropped and remaining row counts, and totals, computed from the written output.
    """
    spark = tables.spark
    row_counts = materialize(
        union_views(*tables.fact_views()).groupBy("object_id").count()
    )
    duplicate_sites = materialize(_find_duplicate_sites(tables.building_objects))
    all_ids = (
        tables.building_objects.select("id")
        .union(row_counts.select("object_id"))
        .distinct()
    )
    id_mapping = (
        all_ids.toDF("object_id")
        .join(duplicate_sites, "object_id", "left")
        .select("object_id", F.coalesce("site_id", "object_id").alias("site_id"))
    )

    def write(path: str) -> None:
        id_mapping.write.parquet(f"{path}/site_ids.parquet")
        for name in FACT_VIEWS:
            _merged(tables[name], duplicate_sites).write.parquet(
                f"{path}/{name}.parquet"
            )

    publish(spark, folder, write)
    merged_id = F.when(F.col("object_id") != F.col("site_id"), F.col("object_id"))
    sites = (
        spark.read.parquet(f"{folder}/site_ids.parquet")
        .join(row_counts, "object_id", "left")
        .groupBy("site_id")
        .agg(
            sorted_set(merged_id).alias("merged_ids"), F.sum("count").alias("n_before")
        )
        .withColumnRenamed("site_id", "object_id")
    )
    is_work = F.col("is_work")
    totals = (
        union_views(*Tables.from_parquet(spark, folder).fact_views())
        .groupBy("object_id")
        .agg(
            F.count_if(is_work).alias("work_rows"),
            F.count_if(~is_work).alias("resource_rows"),
            F.sum(F.when(is_work, F.col("fraction"))).alias("work_total"),
            F.sum(F.when(~is_work, F.col("fraction"))).alias("resource_total"),
        )
    )
    n_dropped = F.col("n_before") - F.col("work_rows") - F.col("resource_rows")
    return (
        sites.join(totals, "object_id", "left")
        .fillna(0)
        .select(
            "object_id",
            "merged_ids",
            n_dropped.alias("dropped_rows"),
            *totals.columns[1:],
        )
    )


def _find_duplicate_sites(building_objects: DataFrame) -> DataFrame:
    """Map each ``object_id`` with a duplicate name to its canonical ``site_id``."""
    named_sites = building_objects.where(F.col("name") != "")
    counts = named_sites.groupBy("name").agg(
        F.min("id").alias("site_id"), F.count("*").alias("n")
    )
    duplicate_sites = splittable_join(named_sites, counts.where(F.col("n") > 1), "name")
    return duplicate_sites.select(F.col("id").alias("object_id"), "site_id")


def _merged(view: DataFrame, duplicate_sites: DataFrame) -> DataFrame:
    """Deduplicate rows of duplicate sites under their canonical id; pass other rows through."""
    unaffected = splittable_join(view, duplicate_sites, "object_id", "left_anti")
    dedup_key = F.struct(
        *[name for name in FACT_COLUMNS if name not in ("object_id", "fraction")]
    )
    candidates = splittable_join(view, duplicate_sites, "object_id").withColumn(
        "report", dedup_key
    )
    min_ids = candidates.groupBy("site_id", "report").agg(
        F.min("object_id").alias("first_id")
    )
    deduplicated = (
        splittable_join(candidates, min_ids, ["site_id", "report"])
        .where(F.isnull("date") | (F.col("object_id") == F.col("first_id")))
        .withColumn("object_id", F.col("site_id"))
    )
    return unaffected.select(*view.columns).union(deduplicated.select(*view.columns))
