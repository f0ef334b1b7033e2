"""Shared data model: table schemas, classification levels and schedule keys.

A *site* (``object_id``) reports *works* and *resources* daily. A *line* is one row of a
site's schedule, and a *cell* is the mean amount reported for a line on one date.
"""

import datetime
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

#: Default schedule start date. Earlier dates are data-entry placeholders.
HISTORY_START = datetime.date(1970, 1, 1)

#: Sentinel for an unlimited page size or batch size.
NO_LIMIT = -1

#: Default exclusive limit on the number of work rows per page.
DEFAULT_PAGE_SIZE = 1000

#: Absolute tolerance for treating an amount as zero.
ZERO_TOLERANCE = 1e-9

SITE_DAY_KEYS = ("object_id", "date")

#: Columns that identify a schedule line, in pivot display and sort order.
LINE_KEYS = (
    "processed_name",
    "granulary_name",
    "typed_lvl2_name",
    "name",
    "physical_volume",
    "object_name",
    "measurement_unit",
)
PIVOT_KEYS = ("is_work", *LINE_KEYS)
SITE_LINE_KEYS = ("object_id", *LINE_KEYS)


class Level(Enum):
    """One of three independent classifications of a work.

    Each level has a ``column`` in the fact views, a foreign key (``link``) in ``work_info``, and a
    catalogue ``table`` in databases that store one per level. ``Level("granulary_name")`` looks up
    a level by column name and raises ``ValueError`` for an unknown name.
    """

    PROCESSED = "processed_name", "id_processed_work", "processed_works"
    GRANULARY = "granulary_name", "id_granulary_work", "granulary_works"
    TYPED_LVL2 = "typed_lvl2_name", "id_typed_lvl2_work", "typed_lvl2_works"

    def __new__(cls, column: str, link: str, table: str):
        level = object.__new__(cls)
        level._value_ = column
        level.column, level.link, level.table = column, link, table
        return level


@dataclass(frozen=True, eq=False)
class CustomLevel:
    """A user-defined classification, accepted by any search, pull or listing that takes a level.

    ``column`` is a column of the work view, ``catalogue`` is a lookup table of ``id`` and ``name``,
    and ``link`` is the foreign key in ``work_info`` that references the catalogue.
    """

    column: str
    catalogue: DataFrame
    link: str


AnyLevel = Level | CustomLevel | str


def resolve_level(level: AnyLevel) -> Level | CustomLevel:
    """Resolve a column name to its built-in level. Level objects are returned unchanged."""
    return level if isinstance(level, CustomLevel) else Level(level)


LEVEL_COLUMNS = tuple(level.column for level in Level)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
LOCAL_TIME = TimestampNTZType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by nullable ``columns``."""
    inherited = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in columns.items()]
    )


FACT_SCHEMA = schema(
    object_id=BIGINT,
    object_name=STRING,
    date=DATE,
    name=STRING,
    processed_name=STRING,
    granulary_name=STRING,
    typed_lvl2_name=STRING,
    physical_volume=DOUBLE,
    measurement_unit=STRING,
    fraction=DOUBLE,
)
FACT_COLUMNS = tuple(FACT_SCHEMA.names)
TAGGED_FACT_SCHEMA = schema(FACT_SCHEMA, is_work=BOOLEAN)
LINE_SCHEMA = StructType([FACT_SCHEMA[name] for name in LINE_KEYS])
CELL_SCHEMA = schema(
    schema(object_id=BIGINT, is_work=BOOLEAN), LINE_SCHEMA, date=DATE, fraction=DOUBLE
)

FACT_VIEWS = ("works_names_mv", "resource_names_mv")

TABLE_SCHEMAS = {
    "works_names_mv": FACT_SCHEMA,
    "resource_names_mv": FACT_SCHEMA,
    "building_objects": schema(id=BIGINT, name=STRING),
    "object_schedules": schema(id=BIGINT, id_building_object=BIGINT),
    "object_day": schema(id=BIGINT, id_object_schedules=BIGINT, date=DATE),
    "work_completeness": schema(
        id_work=BIGINT, id_object_day=BIGINT, fraction=DOUBLE, reported_at=LOCAL_TIME
    ),
    "resource_usage": schema(
        id_resource=BIGINT,
        id_object_day=BIGINT,
        fraction=DOUBLE,
        reported_at=LOCAL_TIME,
    ),
    "works": schema(id=BIGINT, name=STRING),
    "work_info": schema(
        id_work=BIGINT,
        id_granulary_work=BIGINT,
        id_processed_work=BIGINT,
        id_typed_lvl2_work=BIGINT,
        physical_volume=DOUBLE,
        measurement_unit=STRING,
    ),
    "work_levels": schema(id=BIGINT, name_level=STRING, name=STRING),
    "basic_resources": schema(
        id=BIGINT,
        name=STRING,
        processed_name=STRING,
        granulary_name=STRING,
        typed_lvl2_name=STRING,
        physical_volume=DOUBLE,
        measurement_unit=STRING,
    ),
    "pulls": schema(
        pull_id=BIGINT, name_level=STRING, works=STRING_ARRAY, resources=STRING_ARRAY
    ),
}
