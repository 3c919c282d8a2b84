"""Raw export lines holding one extended-JSON document each.

Each line, after dropping a leading byte-order mark and surrounding white
space, must be exactly one JSON object; empty lines are skipped and any
other line is quarantined with its file name and line number.

Extended-JSON wrappers are unwrapped per top-level field:

* ``{"$oid": text}`` gives the text;
* ``{"$date": text}``, ``{"$date": {"$numberLong": ms}}`` and plain instant
  text in the same field give a UTC instant;
* ``{"$numberLong": digits}`` gives a bigint.

The schema is the union of keys over all lines, inferred in Spark with two
small aggregations (key listing, then wrapper counts and merged plain types
per key); the documents themselves never leave the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StringType, TimestampType

from docland.functions.json_text import is_json_object, repeated_keys_allowed, spark_type_from_variant_schema
from docland.functions.text import trim_blanks
from docland.functions.timestamps import millis_to_instant, text_to_instant

def _path(key: str, *inner: str) -> str:
    parts = [key, *inner]
    return "$" + "".join("['" + p.replace("\\", "\\\\").replace("'", "\\'") + "']" for p in parts)


def clean_line(line: Column) -> Column:
    """Line text without a leading byte-order mark and surrounding white space."""
    return trim_blanks(F.regexp_replace(line, "^\\uFEFF", ""))


def split_lines(lines: DataFrame, line: str = "line") -> tuple[DataFrame, DataFrame]:
    """(documents, quarantine): parsed object lines as a variant ``doc`` column
    next to the source columns, and the non-empty lines that are not one object."""
    text = clean_line(F.col(line))
    marked = lines.select("*", text.alias("_text"), is_json_object(text).alias("_is_object"))
    nonempty = marked.where(F.col("_text") != "")
    with repeated_keys_allowed(lines.sparkSession):
        docs = nonempty.where(F.col("_is_object")).select(*lines.columns, F.try_parse_json(F.col("_text")).alias("doc"))
    quarantine = nonempty.where(~F.col("_is_object")).select(*lines.columns)
    return docs, quarantine


def _wrapper_probe(doc: Column, key: str) -> dict[str, Column]:
    return {
        "oid": F.try_variant_get(doc, _path(key, "$oid"), "string"),
        "date_long": F.try_variant_get(doc, _path(key, "$date", "$numberLong"), "string"),
        "date_text": F.when(F.schema_of_variant(F.variant_get(doc, _path(key, "$date"), "variant")) == "STRING",
                            F.try_variant_get(doc, _path(key, "$date"), "string")),
        "long": F.try_variant_get(doc, _path(key, "$numberLong"), "string"),
    }


_WRAPPER = r"^OBJECT<`?\$({names})`?:"


def infer_document_types(docs: DataFrame, doc: str = "doc", cursor: str = "updatedAt") -> dict[str, tuple[str, DataType]]:
    """Field name -> (form, Spark type) for every top-level key of the documents.

    Forms: 'date', 'oid', 'long' and 'number' for fields whose values all fit,
    wrapped or not, and 'plain' otherwise; a field that mixes wrapped values
    with others is text, so that no value is lost. The ``cursor`` is always a
    date, also as plain text; plain text of other fields stays text, with its offset. One aggregation grouped by
    key over the documents' top-level entries counts the forms and merges the
    plain values' types; it is combined on each task first.
    """
    entries = docs.select(F.explode(F.variant_get(F.col(doc), "$", "map<string,variant>")).alias("key", "value"))
    typed = entries.select("key", "value", F.schema_of_variant(F.col("value")).alias("schema"))
    schema = F.col("schema")

    def wrapped(names: str) -> Column:
        return schema.rlike(_WRAPPER.format(names=names))

    whole = schema.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | wrapped("numberLong")
    number = whole | schema.startswith("DECIMAL") | schema.isin("DOUBLE", "FLOAT")
    stats = typed.where(schema != "VOID").groupBy("key").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(wrapped("date")).alias("date"),
        F.count_if(wrapped("oid") | (schema == "STRING")).alias("text"),
        F.count_if(wrapped("oid")).alias("oid"),
        F.count_if(whole).alias("whole"),
        F.count_if(number).alias("number"),
        F.count_if(wrapped("oid|date|numberLong")).alias("wrapped"),
        F.schema_of_variant_agg(F.col("value")).alias("plain"))
    # Keys with nulls only are text columns.
    out = {row.key: ("plain", StringType()) for row in typed.select("key").distinct().collect()}
    for row in stats.collect():
        if row.date == row.n or row.key == cursor:
            out[row.key] = ("date", TimestampType())
        elif row.oid and row.text == row.n:
            out[row.key] = ("oid", StringType())
        elif row.whole == row.n:
            out[row.key] = ("long", LongType())
        elif row.number == row.n:
            out[row.key] = ("number", DoubleType())
        elif row.wrapped:
            out[row.key] = ("plain", StringType())
        else:
            out[row.key] = ("plain", spark_type_from_variant_schema(row.plain) or StringType())
    return dict(sorted(out.items()))


def unwrap_field(doc: Column, key: str, form: str, dtype: DataType) -> Column:
    """Typed value of one top-level field, extended-JSON wrappers removed."""
    probe = _wrapper_probe(doc, key)
    plain_text = F.try_variant_get(doc, _path(key), "string")
    if form == "oid":
        return F.coalesce(probe["oid"], plain_text)
    if form == "date":
        return F.coalesce(text_to_instant(probe["date_text"]),
                          millis_to_instant(probe["date_long"].try_cast("bigint")),
                          F.when(F.schema_of_variant(F.variant_get(doc, _path(key), "variant")) == "STRING",
                                 text_to_instant(plain_text)),
                          millis_to_instant(F.try_variant_get(doc, _path(key), "bigint")))
    if form == "long":
        return F.coalesce(probe["long"].try_cast("bigint"), F.try_variant_get(doc, _path(key), "bigint"))
    if form == "number":
        return F.coalesce(probe["long"].try_cast("double"), F.try_variant_get(doc, _path(key), "double"))
    if isinstance(dtype, StringType):
        # Text fields keep their text; other JSON values give their JSON text.
        return F.try_variant_get(doc, _path(key), "string")
    return F.try_variant_get(doc, _path(key), dtype.simpleString())


def scan_documents(lines: DataFrame, line: str = "line", cursor: str = "updatedAt") -> tuple[DataFrame, DataFrame]:
    """Typed documents (keys in sorted order, then the source columns) and the quarantine.

    A document whose ``cursor`` can't be read has a NULL there, and its line is in the quarantine too.
    """
    docs, quarantine = split_lines(lines, line)
    types = infer_document_types(docs, cursor=cursor)
    d = F.col("doc")
    fields = {k: unwrap_field(d, k, form, t).cast(t) for k, (form, t) in types.items()}
    if cursor in fields:
        given = F.schema_of_variant(F.variant_get(d, _path(cursor), "variant"))
        quarantine = quarantine.unionByName(docs.where((given != "VOID") & fields[cursor].isNull()).select(*lines.columns))
    keep = [c for c in lines.columns if c != line]
    return docs.select(*(field.alias(k) for k, field in fields.items()), *keep), quarantine


def date_forms(docs: DataFrame, key: str = "updatedAt") -> DataFrame:
    """Form of one date field per document ('date_text', 'date_long', 'text', 'absent') and its instant."""
    d = F.col("doc")
    probe = _wrapper_probe(d, key)
    value = F.variant_get(d, _path(key), "variant")
    schema = F.schema_of_variant(value)
    form = (F.when(probe["date_text"].isNotNull(), "date_text")
            .when(probe["date_long"].isNotNull(), "date_long")
            .when(schema == "STRING", "text")
            .when(value.isNull() | (schema == "VOID"), "absent"))
    updated = unwrap_field(d, key, "date", TimestampType())
    return docs.select("*", form.alias("form"), updated.alias("updated"))
