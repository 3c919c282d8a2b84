"""Recursive flattening of nested documents into flat rows.

Rules, applied until no struct, array or JSON-object string is left:

* a struct ``c`` becomes one ``c_<field>`` column per field, in the struct's
  place; a NULL struct gives NULL children and a struct without fields
  disappears;
* an array becomes one row per element under its own name; NULL, empty and
  ``[NULL]`` arrays give one NULL row, so sibling arrays multiply rows;
* an array whose flattened name is listed for spreading becomes columns
  instead: ``c_other_1`` .. ``c_other_4`` for plain elements, and for contact
  arrays (structs carrying ``invalid`` and ``isPrimary`` flags) a ``c_primary``
  array of the valid primaries, which is exploded, plus four slots for the
  first valid non-primary elements;
* a string column whose non-NULL values are all JSON objects is parsed with a
  schema merged over all its values, and the resulting struct is flattened in
  turn (JSON inside JSON included).

Names join the path with ``_``; in field and JSON key names, characters other
than ASCII letters, digits and ``_`` become ``_`` (``x-prio`` gives
``x_prio``). Top-level column names are kept as they are. Names that would
collide ignoring case are refused before any row is produced.

Everything is expressed as ``select`` and ``explode_outer`` over built-in
expressions, so Catalyst keeps the plan narrow: no shuffle, no Python. The
only actions are the JSON-schema probes in :func:`infer_json_schemas`, one
aggregation per level of JSON nesting; pass pinned schemas to keep the plan
lazy (streaming, recurring loads).
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from docland.functions.json_text import is_json_object, repeated_keys_allowed, spark_type_from_variant_schema, with_telling_fractions

ARRAY = "[]"
"""Path step that stands for 'each element of the array'."""

JsonSchemas = dict
"""Mapping of a string leaf's path (tuple of field names and ARRAY steps) to
the StructType its JSON objects parse to, or None when it stays text."""


class FlattenError(ValueError):
    """The document shape cannot be flattened as asked."""


class MissingFlagError(FlattenError):
    """A spread contact array lacks one of its flag fields."""

    def __init__(self, column: str, flag: str):
        super().__init__(f"array column {column!r} cannot be spread: its elements have no {flag!r} field")
        self.column = column
        self.flag = flag


class NameCollisionError(FlattenError):
    """Two source paths would produce the same flat column name."""

    def __init__(self, pairs: list[tuple[str, str]]):
        text = ", ".join(f"{a!r} and {b!r}" for a, b in pairs)
        super().__init__(f"flattened column names collide (case-insensitive): {text}")
        self.pairs = pairs


@dataclass(frozen=True)
class SpreadOptions:
    """How listed arrays are spread into columns."""

    slots: int = 4
    invalid_field: str = "invalid"
    primary_field: str = "isPrimary"


def col_ref(name: str) -> Column:
    """Column by exact name, safe for dots, spaces and back-quotes."""
    return F.col("`" + name.replace("`", "``") + "`")


def child_name(parent: str, key: str) -> str:
    return f"{parent}_{re.sub(r'[^0-9A-Za-z_]', '_', key)}"


def dotted(path: tuple) -> str:
    return ".".join(p for p in path if p != ARRAY)


# ---------------------------------------------------------------------------
# JSON detection and schema inference
# ---------------------------------------------------------------------------


def _field_getter(name: str):
    return lambda v: v.getField(name)


def _values_of(expr: Column, multi: bool, fn) -> Column:
    return F.transform(expr, fn) if multi else fn(expr)


def _string_leaves(schema: StructType, decided: JsonSchemas) -> list[tuple[tuple, Column, bool]]:
    """Undecided string leaves reachable through structs, arrays and decided JSON.

    Each leaf comes with an expression giving its value (multi=False) or an
    array of all its values in the row (multi=True, for leaves under arrays).
    """
    out: list[tuple[tuple, Column, bool]] = []

    def walk(expr: Column, dtype: DataType, path: tuple, multi: bool) -> None:
        if isinstance(dtype, StructType):
            for f in dtype.fields:
                name = f.name
                walk(_values_of(expr, multi, _field_getter(name)), f.dataType, path + (name,), multi)
        elif isinstance(dtype, ArrayType):
            walk(F.flatten(expr) if multi else expr, dtype.elementType, path + (ARRAY,), True)
        elif isinstance(dtype, StringType):
            if path not in decided:
                out.append((path, expr, multi))
            elif isinstance(decided[path], StructType) and decided[path].fields:
                schema_ = decided[path]
                parsed = _values_of(expr, multi, lambda v: F.from_json(v, schema_))
                walk(parsed, schema_, path, multi)

    for f in schema.fields:
        walk(col_ref(f.name), f.dataType, (f.name,), False)
    return out


def _object_texts(values: Column) -> Column:
    return F.filter(values, lambda v: is_json_object(v))


def infer_json_schemas(df: DataFrame, pinned: JsonSchemas | None = None) -> JsonSchemas:
    """Decide, for every string leaf of ``df``, whether it holds JSON objects.

    A leaf is JSON when it has at least one non-NULL value and every non-NULL
    value is one JSON object; its schema is merged over all values with
    ``schema_of_variant_agg`` (keys sorted, integers bigint, fractions and
    mixes double, conflicts and null-only keys string, empty objects dropped).

    One aggregation job per nesting level covers every leaf of that level;
    the aggregation is partial on each task, so the job moves one small row
    per task, whatever the table size. JSON text found inside parsed JSON is
    examined on the next level.
    """
    decided: JsonSchemas = dict(pinned or {})
    while leaves := _string_leaves(df.schema, decided):
        # Values and object flags are projected first, so each value is tested
        # once even though two aggregates read the flag.
        projected, aggs = [], []
        for i, (_, expr, multi) in enumerate(leaves):
            value, flag = F.col(f"_v{i}"), F.col(f"_o{i}")
            if multi:
                projected += [expr.alias(f"_v{i}"), _object_texts(expr).alias(f"_o{i}")]
                n_objects = F.coalesce(F.size(flag), F.lit(0))
                aggs += [
                    F.sum(F.coalesce(F.size(F.filter(value, lambda v: v.isNotNull())), F.lit(0))).alias(f"n{i}"),
                    F.sum(n_objects).alias(f"o{i}"),
                    F.schema_of_variant_agg(
                        F.when(n_objects > 0, F.try_parse_json(
                            with_telling_fractions(F.concat(F.lit("["), F.array_join(flag, ","), F.lit("]")))))
                    ).alias(f"s{i}"),
                ]
            else:
                projected += [expr.alias(f"_v{i}"), is_json_object(expr).alias(f"_o{i}")]
                aggs += [
                    F.count(value).alias(f"n{i}"),
                    F.count_if(flag).alias(f"o{i}"),
                    F.schema_of_variant_agg(F.when(flag, F.try_parse_json(with_telling_fractions(value)))).alias(f"s{i}"),
                ]
        with repeated_keys_allowed(df.sparkSession):
            row = df.select(*projected).agg(*aggs).first()
        for i, (path, _, multi) in enumerate(leaves):
            n_nonnull, n_objects, text = row[f"n{i}"] or 0, row[f"o{i}"] or 0, row[f"s{i}"]
            if n_nonnull > 0 and n_objects == n_nonnull:
                dtype = spark_type_from_variant_schema(text)
                if multi and isinstance(dtype, ArrayType):
                    dtype = dtype.elementType
                decided[path] = dtype if isinstance(dtype, StructType) else StructType([])
            else:
                decided[path] = None
    return decided


# ---------------------------------------------------------------------------
# Planning: final names, flag checks, collisions
# ---------------------------------------------------------------------------


def _check_flags(name: str, element: StructType, options: SpreadOptions) -> None:
    names = set(element.fieldNames())
    if options.invalid_field not in names:
        raise MissingFlagError(name, options.invalid_field)
    if options.primary_field not in names:
        raise MissingFlagError(name, options.primary_field)


def final_columns(schema: StructType, json_schemas: JsonSchemas, spread=(), options: SpreadOptions = SpreadOptions()
                  ) -> list[tuple[str, tuple]]:
    """Flat column names, in output order, with the source path of each."""
    spread = set(spread)
    out: list[tuple[str, tuple]] = []

    def walk(name: str, dtype: DataType, path: tuple) -> None:
        if isinstance(dtype, StructType):
            for f in dtype.fields:
                walk(child_name(name, f.name), f.dataType, path + (f.name,))
        elif isinstance(dtype, ArrayType):
            element, epath = dtype.elementType, path + (ARRAY,)
            if name in spread:
                if isinstance(element, StructType):
                    _check_flags(name, element, options)
                    walk(f"{name}_primary", element, epath)
                for k in range(1, options.slots + 1):
                    walk(f"{name}_other_{k}", element, epath)
            else:
                walk(name, element, epath)
        elif isinstance(dtype, StringType) and isinstance(json_schemas.get(path), StructType):
            walk(name, json_schemas[path], path)
        else:
            out.append((name, path))

    for f in schema.fields:
        walk(f.name, f.dataType, (f.name,))
    return out


def find_name_collisions(schema: StructType, json_schemas: JsonSchemas, spread=(),
                         options: SpreadOptions = SpreadOptions()) -> list[tuple[str, str]]:
    """Pairs of dotted source paths whose flat names are equal ignoring case.

    The shallower path comes first, then the one earlier in the schema.
    """
    groups: dict[str, list[tuple[int, int, str]]] = {}
    for order, (name, path) in enumerate(final_columns(schema, json_schemas, spread, options)):
        source = dotted(path)
        groups.setdefault(name.lower(), []).append((source.count(".") + 1, order, source))
    pairs = []
    for members in groups.values():
        members = sorted({m[2]: m for m in members}.values())
        for i in range(len(members)):
            for j in range(i + 1, len(members)):
                pairs.append((members[i][2], members[j][2]))
    return pairs


# ---------------------------------------------------------------------------
# Execution
# ---------------------------------------------------------------------------


@dataclass(eq=False)
class _Item:
    name: str
    col: Column
    dtype: DataType
    path: tuple
    fresh: bool = field(default=False)


def _expand(item: _Item, json_schemas: JsonSchemas) -> tuple[list[_Item], bool]:
    """Expand structs in place; turn JSON text into a parsed struct item."""
    if isinstance(item.dtype, StructType):
        out: list[_Item] = []
        parsed = False
        for f in item.dtype.fields:
            sub, p = _expand(_Item(child_name(item.name, f.name), item.col.getField(f.name), f.dataType,
                                   item.path + (f.name,)), json_schemas)
            out += sub
            parsed = parsed or p
        return out, parsed
    if isinstance(item.dtype, StringType) and isinstance(json_schemas.get(item.path), StructType):
        schema = json_schemas[item.path]
        if not schema.fields:
            return [], False
        return [_Item(item.name, F.from_json(item.col, schema), schema, item.path)], True
    return [item], False


def flatten(df: DataFrame, spread=(), json_schemas: JsonSchemas | None = None,
            options: SpreadOptions = SpreadOptions(), infer_missing: bool = True) -> DataFrame:
    """Flatten every column of ``df`` (see the module docstring for the rules).

    ``spread`` lists flattened array names to spread into columns instead of
    rows. ``json_schemas`` pins JSON decisions (typically inferred over a
    whole source table with :func:`infer_json_schemas`); leaves missing from
    it are inferred over ``df`` itself, unless ``infer_missing`` is false
    (streaming), in which case they stay text and no job runs.
    """
    spread = set(spread)
    if json_schemas is None or _string_leaves(df.schema, json_schemas):
        if infer_missing:
            json_schemas = infer_json_schemas(df, json_schemas)
        else:
            json_schemas = dict(json_schemas or {})
            while leaves := _string_leaves(df.schema, json_schemas):
                json_schemas.update({path: None for path, _, _ in leaves})
    collisions = find_name_collisions(df.schema, json_schemas, spread, options)
    if collisions:
        raise NameCollisionError(collisions)

    items = [_Item(f.name, col_ref(f.name), f.dataType, (f.name,)) for f in df.schema.fields]
    while True:
        expanded: list[_Item] = []
        parsed_any = False
        for item in items:
            sub, parsed = _expand(item, json_schemas)
            expanded += sub
            parsed_any = parsed_any or parsed
        df = df.select(*[i.col.alias(i.name) for i in expanded])
        items = [_Item(i.name, col_ref(i.name), i.dtype, i.path) for i in expanded]
        if parsed_any:
            # Parsed JSON is materialised once, then its fields expand next round.
            continue
        arrays = [i for i in items if isinstance(i.dtype, ArrayType)]
        if not arrays:
            return df
        for array in arrays:
            element, epath = array.dtype.elementType, array.path + (ARRAY,)
            at = next(k for k, i in enumerate(items) if i.name == array.name)
            if array.name in spread:
                items[at:at + 1] = _spread_items(array, element, epath, options)
                df = df.select(*[i.col.alias(i.name) for i in items])
                items = [_Item(i.name, col_ref(i.name), i.dtype, i.path) for i in items]
            else:
                df = df.select(*[F.explode_outer(i.col).alias(i.name) if k == at else i.col
                                 for k, i in enumerate(items)])
                items[at] = _Item(array.name, col_ref(array.name), element, epath)


def _spread_items(array: _Item, element: DataType, epath: tuple, options: SpreadOptions) -> list[_Item]:
    source = array.col
    if isinstance(element, StructType):
        _check_flags(array.name, element, options)
        valid = F.filter(source, lambda x: x.getField(options.invalid_field) == F.lit(False))
        primary = F.filter(valid, lambda x: x.getField(options.primary_field) == F.lit(True))
        others = F.filter(valid, lambda x: x.getField(options.primary_field) == F.lit(False))
        out = [_Item(f"{array.name}_primary", primary, ArrayType(element, True), array.path)]
    else:
        others = source
        out = []
    for k in range(options.slots):
        out.append(_Item(f"{array.name}_other_{k + 1}", F.get(others, k), element, epath))
    return out


def explode_rows(df: DataFrame, column: str) -> DataFrame:
    """One row per element of ``column`` in place; NULL or empty gives one NULL row."""
    return df.select(*[F.explode_outer(col_ref(c)).alias(c) if c == column else col_ref(c) for c in df.columns])


def flatten_struct(df: DataFrame, column: str) -> DataFrame:
    """Replace struct ``column`` by one ``column_<field>`` column per field, in place."""
    cols = []
    for f in df.schema.fields:
        if f.name == column and isinstance(f.dataType, StructType):
            cols += [col_ref(column).getField(s.name).alias(child_name(column, s.name)) for s in f.dataType.fields]
        else:
            cols.append(col_ref(f.name))
    return df.select(*cols)
