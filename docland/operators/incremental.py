"""Incremental extracts: documents changed since a load mark, flattened.

A table is described once by a :class:`TableSpec` (control-table name,
cursor column and how to read it, key, arrays to spread). The extract keeps
rows whose cursor is at or after the mark (inclusive, no upper bound),
projects them to the configured columns and flattens them with JSON schemas
pinned to the whole source table, so every increment of a table gets the
same column types.

When the cursor is stored as a timestamp the mark is compared in that type,
so the predicate reaches the Parquet scan (``PushedFilters``) and row groups
outside the range are skipped. Text cursors are read as instants first;
rows whose text cannot be read are set aside for quarantine.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from docland.functions.timestamps import text_is_readable, text_to_instant
from docland.operators.flatten import JsonSchemas, flatten, infer_json_schemas
from docland.runtime import existing_table
from docland.sources.control import mark_literal, project_configured


@dataclass(frozen=True)
class TableSpec:
    """What a landing load needs to know about one source table."""

    name: str
    cursor: str = "updatedAt"
    key: str = "_id"
    cursor_is_text: bool = False
    spread: tuple = field(default=())

    def cursor_instant(self) -> Column:
        c = F.col(self.cursor)
        return text_to_instant(c) if self.cursor_is_text else c


CAMPAIGN = TableSpec("campaign")
CONTACT = TableSpec("contact", cursor_is_text=True, spread=("emails", "phones"))
MAILING = TableSpec("mailing")


def select_since(source: DataFrame, spec: TableSpec, mark_micros: int | None) -> DataFrame:
    """Rows whose cursor is at or after the mark; every row when there is no mark.

    A NULL or unreadable cursor never passes a mark.
    """
    if mark_micros is None:
        return source
    return source.where(spec.cursor_instant() >= mark_literal(mark_micros))


def unreadable_cursors(source: DataFrame, spec: TableSpec) -> DataFrame:
    """Key and cursor text of rows whose cursor is present but cannot be read.

    Only the two columns are read, so setting them aside costs a narrow scan.
    """
    if not spec.cursor_is_text:
        return source.select(spec.key, spec.cursor).limit(0)
    return source.select(spec.key, spec.cursor).where(~text_is_readable(F.col(spec.cursor)))


def quarantine_unreadable(spark: SparkSession, source: DataFrame, spec: TableSpec, path: str) -> int:
    """Set unreadable cursors aside at ``path``, each once however often the source is loaded; how many are new."""
    bad, known = unreadable_cursors(source, spec), existing_table(spark, path)
    if known is not None:
        bad = bad.join(known.distinct(), bad.columns, "left_anti")
    new = Observation(f"{spec.name}_{uuid.uuid4().hex[:8]}_quarantine")
    bad.distinct().observe(new, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(path)
    return new.get.get("rows", 0)


def skip_landed(increment: DataFrame, landed: DataFrame, spec: TableSpec, mark_micros: int | None) -> DataFrame:
    """Drop increment rows whose (key, cursor) pair already sits in the landing table.

    Only landed rows at or after the mark can match, so the landing table is
    read with that predicate pushed down and only its two key columns.
    """
    seen = landed.select(spec.key, spec.cursor)
    if mark_micros is not None and not spec.cursor_is_text:
        seen = seen.where(F.col(spec.cursor) >= mark_literal(mark_micros))
    return increment.join(seen.distinct(), [spec.key, spec.cursor], "left_anti")


def missing_versions(source: DataFrame, landed: DataFrame, spec: TableSpec) -> DataFrame:
    """Source rows whose (key, cursor) pair has no row in the landing table; a NULL cursor equals NULL.

    The pairs are compared first, from two columns of each table.  Whole rows are only
    read for the missing pairs, which are few in a table that loads keep up to date.
    """
    def pairs(table: DataFrame) -> DataFrame:
        return table.select(F.col(spec.key).alias("_key"), F.col(spec.cursor).alias("_cursor")).distinct()

    def same(left: DataFrame, right: DataFrame, key: str, cursor: str) -> Column:
        return left[key].eqNullSafe(right["_key"]) & left[cursor].eqNullSafe(right["_cursor"])

    wanted, seen = pairs(source), pairs(landed)
    missing = wanted.join(seen, same(wanted, seen, "_key", "_cursor"), "left_anti").toDF("_key", "_cursor")
    return source.join(missing, same(source, missing, spec.key, spec.cursor), "left_semi")


def pinned_json_schemas(source: DataFrame, columns: list[str]) -> JsonSchemas:
    """JSON decisions over the whole source table, for the configured columns."""
    return infer_json_schemas(project_configured(source, columns))


def json_schemas_to_text(schemas: JsonSchemas) -> str:
    """Serialise pinned JSON decisions, so recurring loads can reuse them without a scan."""
    return json.dumps([{"path": list(path), "schema": None if t is None else json.loads(t.json())}
                       for path, t in sorted(schemas.items())])


def json_schemas_from_text(text: str) -> JsonSchemas:
    return {tuple(e["path"]): None if e["schema"] is None else StructType.fromJson(e["schema"])
            for e in json.loads(text)}


def stored_json_schemas(spark: SparkSession, path: str, source: DataFrame, columns: list[str]) -> JsonSchemas:
    """The JSON decisions stored at ``path``; made over ``source`` and stored there on first use."""
    stored = existing_table(spark, path)
    if stored is not None:
        return json_schemas_from_text(stored.first()["schemas"])
    schemas = pinned_json_schemas(source, columns)
    spark.createDataFrame([(json_schemas_to_text(schemas),)], "schemas string").coalesce(1).write.parquet(path)
    return schemas


def _key_paths(dtype: DataType, path: str) -> set[str]:
    if isinstance(dtype, ArrayType):
        return _key_paths(dtype.elementType, path)
    if isinstance(dtype, StructType):
        return {path}.union(*(_key_paths(f.dataType, f"{path}.{f.name}") for f in dtype.fields))
    return {path}


def new_json_keys(pinned: JsonSchemas, found: JsonSchemas) -> list[str]:
    """Key paths of ``found`` that a load with the ``pinned`` schemas would leave out."""
    def keys(schemas: JsonSchemas, columns) -> set[str]:
        return set().union(*(_key_paths(schemas[c], ".".join(map(str, c))) for c in columns if schemas.get(c) is not None))

    parsed = [path for path in found if pinned.get(path) is not None]
    return sorted(keys(found, parsed) - keys(pinned, parsed))


def flatten_increment(increment: DataFrame, spec: TableSpec, columns: list[str], json_schemas: JsonSchemas,
                      infer_missing: bool = True) -> DataFrame:
    """Project to the configured columns and flatten with the pinned schemas."""
    return flatten(project_configured(increment, columns), spread=spec.spread, json_schemas=json_schemas,
                   infer_missing=infer_missing)


def incremental_extract(source: DataFrame, spec: TableSpec, columns: list[str], mark_micros: int | None,
                        json_schemas: JsonSchemas | None = None) -> DataFrame:
    """Flat rows of every document version changed since the mark.

    No deduplication: versions and exact repeats each yield their rows.
    """
    if json_schemas is None:
        json_schemas = pinned_json_schemas(source, columns)
    return flatten_increment(select_since(source, spec, mark_micros), spec, columns, json_schemas)
