"""Joins that preserve parallelism when the data is skewed by site, day or name.

Nothing is broadcast without a size check. Spark broadcasts a side that is below its threshold and
shuffles it otherwise; these helpers ensure that the shuffle join handles hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.plans.scratch import materialize_with_metrics

#: Dates are matched to intervals within blocks of ``2 ** _BLOCK_BITS`` days.
_BLOCK_BITS = 5

#: Intervals that may be broadcast use larger blocks, so that few explode into multiple rows.
_MEASURED_BLOCK_BITS = 8

#: Block numbers wrap around at this value, capping the fan-out of intervals with a sentinel date.
_BLOCK_CYCLE = 32


def splittable_join(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join in a way that lets adaptive query execution (AQE) split skewed partitions.

    Spark splits a skewed partition only if no other operator relies on the join's shuffles. It
    skips the optimization when an aggregate before or after the join shares the partitioning,
    which is typical for joins on ``object_id``. Adding a hash of the join keys as an extra key
    prevents that sharing without changing the result.
    """
    keys = [on] if isinstance(on, str) else list(on)
    left_schema = rows.schema
    key_hash = F.hash(*[F.col(key).try_cast(left_schema[key].dataType) for key in keys])
    joined = rows.withColumn("_tag", key_hash).join(
        other.withColumn("_tag", key_hash), [*keys, "_tag"], how
    )
    return joined.drop("_tag")


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_column: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with unique keys, salting to spread hot keys across all tasks.

    The salt is a hash of ``salt_column``. A lookup row is replicated only for the salts that
    occur with its key, so rare keys add no overhead. ``rows`` is read twice.
    """
    n_salts = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(salt_column), F.lit(n_salts)))
    salted_lookup = splittable_join(salted.select(key, "_salt").distinct(), lookup, key)
    return salted.join(salted_lookup, [key, "_salt"], how).drop("_salt")


def interval_join(
    rows: DataFrame, intervals: DataFrame, key: str, measure: bool = False
) -> DataFrame:
    """Join each row to the intervals that have the same ``key`` and contain its ``date``.

    ``intervals`` has the inclusive bounds ``from_date`` and ``to_date``, which are dropped from
    the result. Joining on the key and a date block spreads a hot key across blocks and compares
    each row only with nearby intervals.

    Spark overestimates the size of derived intervals, so it would shuffle ``rows``, or even
    broadcast them to a single task. With ``measure``, the intervals are materialized eagerly and
    broadcast if small.
    """
    bits = _MEASURED_BLOCK_BITS if measure else _BLOCK_BITS
    first_block = _date_block("from_date", bits)
    last_block = F.least(_date_block("to_date", bits), first_block + _BLOCK_CYCLE - 1)
    blocks = (
        intervals.where(F.col("from_date") <= F.col("to_date"))
        .withColumn("_block", F.explode(F.sequence(first_block, last_block)))
        .withColumn("_block", F.pmod("_block", F.lit(_BLOCK_CYCLE)))
    )
    return (
        rows.withColumn(
            "_block", F.pmod(_date_block("date", bits), F.lit(_BLOCK_CYCLE))
        )
        .join(broadcast_if_small(blocks) if measure else blocks, [key, "_block"])
        .where(F.col("date").between(F.col("from_date"), F.col("to_date")))
        .drop("_block", "from_date", "to_date")
    )


def broadcast_if_small(df: DataFrame, max_bytes: int = 64 << 20) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its JSON size is at most ``max_bytes``.

    Intended for lookup tables whose join fans out the other side, which must then keep its
    partitioning. Larger tables get a sort-merge join hint. Without it, Spark would use the
    compressed file size, which may be a hundred times smaller, and broadcast them anyway.
    """
    json_bytes = F.sum(F.octet_length(F.to_json(F.struct("*"))))
    materialized, metrics = materialize_with_metrics(df, size=json_bytes)
    return (
        F.broadcast(materialized)
        if (metrics["size"] or 0) <= max_bytes
        else materialized.hint("merge")
    )


def repartition_for_compute(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` to the full shuffle partition count before a compute-heavy step.

    AQE coalesces partitions by byte size, which would leave such a step with too few tasks.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n_partitions, *keys)


def _date_block(date_column: str, bits: int) -> Column:
    return F.shiftright(F.unix_date(date_column), bits)
