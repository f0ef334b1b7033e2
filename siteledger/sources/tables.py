"""Load the input tables from a source and validate them against their declared schemas."""

from collections.abc import Callable, Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DecimalType,
    FloatType,
    IntegerType,
    ShortType,
    StringType,
    StructType,
    TimestampType,
    VarcharType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from siteledger.model import FACT_VIEWS, TABLE_SCHEMAS, Level

#: Source types that are accepted for each declared type and cast to it.
_CASTABLE_TYPES = {
    "bigint": (ByteType, ShortType, IntegerType),
    "double": (ByteType, ShortType, IntegerType, FloatType, DecimalType),
    "string": (StringType, VarcharType),
    "timestamp_ntz": (TimestampType,),
}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has an incompatible type."""


def conform_to_schema(
    df: DataFrame, expected_schema: StructType, table_name: str
) -> DataFrame:
    """Cast ``df`` to the expected column types, or raise a `SchemaError` listing all mismatches.

    Extra columns are preserved.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    errors, casts = [], {}
    for field in expected_schema:
        expected_type = field.dataType.simpleString()
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            errors.append(f"{field.name} is missing")
        elif actual_type.simpleString() == expected_type:
            continue
        elif isinstance(actual_type, _CASTABLE_TYPES.get(expected_type, ())):
            casts[field.name] = F.col(field.name).cast(field.dataType)
        else:
            errors.append(
                f"{field.name} is {actual_type.simpleString()}, not {expected_type}"
            )
    if errors:
        raise SchemaError(
            f"Table {table_name} does not fit its schema: {'; '.join(errors)}"
        )
    return df.withColumns(casts) if casts else df


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from local rows, with size statistics available for join planning."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


class Tables:
    """Exposes the input tables as attributes, such as ``tables.works_names_mv``.

    Tables are loaded and validated lazily, so a source only needs to provide the tables that its
    jobs read.
    """

    def __init__(self, spark: SparkSession, open_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._open_table = open_table
        self._bound: dict[str, DataFrame] = {}

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> "Tables":
        """Read tables from ``<folder>/<table>.parquet``, each a file or a folder of files."""
        return cls(spark, lambda name: spark.read.parquet(f"{folder}/{name}.parquet"))

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> "Tables":
        """Read tables from a database in the session catalog."""
        return cls(spark, lambda name: spark.table(f"{database}.{name}"))

    @classmethod
    def from_frames(
        cls, spark: SparkSession, dataframes: Mapping[str, DataFrame]
    ) -> "Tables":
        """Wrap existing DataFrames, keyed by table name."""
        return cls(spark, dataframes.__getitem__)

    def with_level_tables(self) -> "Tables":
        """Return a copy that builds ``work_levels`` from one ``(id, name)`` table per level."""

        def open_table(name: str) -> DataFrame:
            if name != "work_levels":
                return self._open_table(name)
            first_df, second_df, third_df = (
                self._open_table(level.table).select(
                    "id", F.lit(level.column).alias("name_level"), "name"
                )
                for level in Level
            )
            return first_df.union(second_df).union(third_df)

        return Tables(self.spark, open_table)

    def with_views_in(self, folder: str) -> "Tables":
        """Return a copy that reads the materialized fact views from ``folder``."""
        stored_views = Tables.from_parquet(self.spark, folder)
        return Tables(
            self.spark,
            lambda name: (
                stored_views[name] if name in FACT_VIEWS else self._open_table(name)
            ),
        )

    def with_frames(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the named tables replaced by the given DataFrames."""
        return Tables(
            self.spark,
            lambda name: (
                overrides[name] if name in overrides else self._open_table(name)
            ),
        )

    def fact_views(self) -> tuple[DataFrame, DataFrame]:
        """Return the work and resource fact views."""
        return self.works_names_mv, self.resource_names_mv

    def __contains__(self, name: str) -> bool:
        """Return whether the table exists in the source. Other load errors propagate."""
        try:
            self[name]
        except KeyError:
            return False
        except AnalysisException as error:
            if error.getCondition() not in (
                "PATH_NOT_FOUND",
                "TABLE_OR_VIEW_NOT_FOUND",
            ):
                raise
            return False
        return True

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._bound:
            expected_schema = TABLE_SCHEMAS[name]
            self._bound[name] = conform_to_schema(
                self._open_table(name), expected_schema, name
            )
        return self._bound[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise AttributeError(f"No input table is called {name}")
        return self[name]
