"""What changed from one version of a document to the next, column by column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from docland.functions.timestamps import utc_date
from docland.operators.history import carry_last


def comparable(value: Column, dtype: DataType) -> Column:
    """``value`` in a form that ``<=>`` can compare exactly: maps, at any depth, become sorted lists of their pairs."""
    if isinstance(dtype, MapType):
        pairs = F.transform(F.map_entries(value), lambda e: F.struct(
            comparable(e["key"], dtype.keyType).alias("key"), comparable(e["value"], dtype.valueType).alias("value")))
        return F.array_sort(pairs)
    if isinstance(dtype, ArrayType):
        return F.transform(value, lambda e: comparable(e, dtype.elementType))
    if isinstance(dtype, StructType):
        fields = F.struct(*(comparable(value[f.name], f.dataType).alias(f.name) for f in dtype.fields))
        return F.when(value.isNotNull(), fields)
    return value


def as_text(value: Column, dtype: DataType) -> Column:
    """Strings as they are, anything else as JSON text; instants in UTC, to the microsecond."""
    if isinstance(dtype, StringType):
        return value
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    wrapped = F.to_json(F.struct(value.alias("v")), options)
    return F.when(value.isNotNull(), F.substring(wrapped, 6, F.length(wrapped) - 6))  # without {"v": and }


def version_changes(versions: DataFrame, key: str, at: str) -> DataFrame:
    """One row for each column in which a version differs from the version before it.

    ``versions`` has at most one row for each key and instant ``at``, neither NULL.  Returns the
    key, ``at``, ``field``, ``previous_<at>``, ``old_value`` and ``new_value``.  NULL equals NULL, and
    a key's first version gives no rows.
    """
    fields = [f for f in versions.schema.fields if f.name not in (key, at)]
    whole = F.struct(at, *(F.col(f"`{f.name}`") for f in fields))
    rows = versions.select(key, at, whole.alias("_new"), utc_date(F.col(at)).alias("_day"))
    known = carry_last(rows, key, F.col(at), F.col("_day"), F.col("_new"), "_old").where("_old IS NOT NULL")

    def change(name: str, dtype: DataType) -> Column:
        old, new = F.col("_old")[name], F.col("_new")[name]
        return F.when(~comparable(old, dtype).eqNullSafe(comparable(new, dtype)), F.struct(
            F.lit(name).alias("field"), as_text(old, dtype).alias("old_value"), as_text(new, dtype).alias("new_value")))

    changes = F.array_compact(F.array(*(change(f.name, f.dataType) for f in fields)))
    return (known.select(key, at, F.col("_old")[at].alias(f"previous_{at}"), F.explode(changes).alias("change"))
            .select(key, at, "change.field", f"previous_{at}", "change.old_value", "change.new_value"))
