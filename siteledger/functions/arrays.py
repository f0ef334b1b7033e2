"""Helpers for name sets and numeric series stored in array and map columns."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_set(names: Column | str) -> Column:
    """Return the distinct non-null names in code point order, or an empty array for null input."""
    distinct = F.sort_array(F.array_distinct(F.array_compact(names)))
    return F.coalesce(distinct, empty_array("string"))


def sorted_set(value: Column | str) -> Column:
    """Collect distinct non-null values in ascending order. Use only with bounded cardinality."""
    return F.sort_array(F.collect_set(value))


def empty_array(element_type: str) -> Column:
    """Return an empty array of the given element type."""
    return F.array().cast(f"array<{element_type}>")


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call rather than one per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def is_subset(subset: Column | str, superset: Column | str) -> Column:
    """Check whether every element of ``subset`` is in ``superset``."""
    return F.size(F.array_except(subset, superset)) == 0


def jaccard(shared: Column, size_a: Column, size_b: Column) -> Column:
    """Compute Jaccard similarity from the intersection size ``shared`` and the two set sizes."""
    return shared / (size_a + size_b - shared)


def scatter_to_slots(slots: Column, values: Column) -> Column:
    """Build a dense array with ``values`` at the ascending, 1-based ``slots`` and nulls in gaps."""

    def to_dense(positions: Column) -> Column:
        def left_pad(value: Column, index: Column) -> Column:
            gap = (
                positions[index] - F.coalesce(F.get(positions, index - 1), F.lit(0)) - 1
            )
            return F.array_append(
                F.array_repeat(F.lit(None).cast("double"), gap), value
            )

        return F.flatten(F.transform(values, left_pad))

    # Bind the slots to a lambda variable so they are evaluated once rather than once per value.
    return F.transform(F.array(slots), to_dense)[0]


def max_by_weight(value_col: str, weight_col: str) -> Column:
    """Aggregate to the value with the highest weight, breaking ties by the smallest value."""
    return F.min(F.struct(-F.col(weight_col), F.col(value_col)))[value_col]
