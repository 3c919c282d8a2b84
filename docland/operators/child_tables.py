"""Arrays as tables of their own, so that sibling arrays don't multiply rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def split_arrays(docs: DataFrame, key: str = "_id") -> tuple[DataFrame, dict[str, DataFrame]]:
    """A parent table of all columns that aren't arrays, and a child table for each that is.

    A child has one row for each element: the key, its ``position`` from 1, and its
    fields, or ``value`` where elements have none.  A NULL element keeps its position, with NULL
    fields; NULL and empty arrays give no rows.  Each child reads its own array only, and
    nothing is shuffled.
    """
    arrays = [f for f in docs.schema.fields if isinstance(f.dataType, ArrayType)]
    children = {}
    for field in arrays:
        element = field.dataType.elementType
        names = element.names if isinstance(element, StructType) else []
        values = [F.col("element")[n].alias(n) for n in names] or [F.col("element").alias("value")]
        children[field.name] = docs.select(key, F.posexplode(F.col(f"`{field.name}`")).alias("position", "element")).select(
            key, (F.col("position") + 1).cast("bigint").alias("position"), *values)
    return docs.drop(*(f.name for f in arrays)), children
