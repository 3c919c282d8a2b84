"""Column functions for JSON text held in string columns.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen and never ship rows to Python.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)


_SETTING = threading.RLock()


@contextmanager
def repeated_keys_allowed(spark: SparkSession) -> Iterator[None]:
    """Expressions built inside parse objects that repeat a key, and take its last value.

    Spark fixes the setting when an expression is built, so it needn't last until
    the query runs.  Loads that run in several threads of one session take turns.
    """
    name = "spark.sql.variant.allowDuplicateKeys"
    with _SETTING:
        before = spark.conf.get(name)
        spark.conf.set(name, "true")
        try:
            yield
        finally:
            spark.conf.set(name, before)


_JSON_BLANKS = " \t\n\r"
"""White space allowed around a JSON text."""


def is_json_object(text: Column) -> Column:
    """True when the whole text, white space aside, is exactly one JSON object.

    ``json_object_keys`` is NULL unless the text starts with an object, but it
    ignores trailing text. Wrapping the value as ``[value,0]`` and asking for
    the array length closes that gap: one complete value followed by anything
    other than white space either breaks the array or changes its length.
    NULL text gives false.

    A cheap test on the first and last non-blank characters runs first; the
    parsers only see text that starts with ``{`` and ends with ``}``.
    """
    bare = F.trim(text, F.lit(_JSON_BLANKS))
    braced = (F.substring(bare, 1, 1) == F.lit("{")) & (F.substring(bare, -1, 1) == F.lit("}"))
    whole = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.when(braced, F.coalesce(F.json_object_keys(text).isNotNull() & whole, F.lit(False))) \
        .otherwise(F.lit(False))


def with_telling_fractions(text: Column) -> Column:
    """JSON text for schema inference in which whole fractions such as ``6.0`` show as fractions.

    A parser drops their zeros, and merged with integers they can't be told from
    integers that are too wide for a bigint. Only the inferred types matter, so
    the digit added here never reaches a table.  Strings, and so the names of keys, stay as
    they are: once escaped signs are out of the way, every other piece between quotes is one.
    """
    escaped = {"\\\\": "\ufdd0", '\\"': "\ufdd1"}
    hidden = text
    for sign, stand_in in escaped.items():
        hidden = F.replace(hidden, F.lit(sign), F.lit(stand_in))
    told = F.transform(F.split(hidden, '"', -1), lambda piece, k: F.when(
        k % 2 == 0, F.regexp_replace(piece, r"(?<=[:,\[\s])(-?\d+\.0+)(?=\s*[,}\]])", "$11")).otherwise(piece))
    shown = F.array_join(told, '"')
    for sign, stand_in in escaped.items():
        shown = F.replace(shown, F.lit(stand_in), F.lit(sign))
    return F.when(F.contains(text, F.lit(".0")), shown).otherwise(text)


def parse_object_variant(text: Column) -> Column:
    """Variant of the text when it is one JSON object, else NULL."""
    return F.when(is_json_object(text), F.try_parse_json(text))


# ---------------------------------------------------------------------------
# Variant schema text -> Spark type
# ---------------------------------------------------------------------------

_INTEGER_NAMES = {"BIGINT", "INT", "INTEGER", "SMALLINT", "TINYINT", "LONG", "SHORT", "BYTE"}
_FRACTION_NAMES = {"DOUBLE", "FLOAT", "REAL"}


class _TypeText:
    """Reader for the type text printed by ``schema_of_variant``.

    The grammar is small: ``OBJECT<name: T, ...>``, ``ARRAY<T>``,
    ``DECIMAL(p,s)`` and bare names; field names may be back-quoted.
    """

    def __init__(self, text: str):
        self.text = text
        self.pos = 0

    def _skip(self) -> None:
        while self.pos < len(self.text) and self.text[self.pos] == " ":
            self.pos += 1

    def _expect(self, token: str) -> None:
        self._skip()
        if not self.text.startswith(token, self.pos):
            raise ValueError(f"unexpected type text at {self.pos}: {self.text!r}")
        self.pos += len(token)

    def _word(self) -> str:
        self._skip()
        start = self.pos
        while self.pos < len(self.text) and (self.text[self.pos].isalnum() or self.text[self.pos] == "_"):
            self.pos += 1
        return self.text[start:self.pos]

    def _name(self) -> str:
        self._skip()
        if self.text[self.pos] == "`":
            self.pos += 1
            out = []
            while True:
                ch = self.text[self.pos]
                if ch == "`":
                    if self.text.startswith("``", self.pos):
                        out.append("`")
                        self.pos += 2
                        continue
                    self.pos += 1
                    return "".join(out)
                out.append(ch)
                self.pos += 1
        start = self.pos
        while self.text[self.pos] not in ":":
            self.pos += 1
        return self.text[start:self.pos].strip()

    def read(self):
        """Return a nested tuple description: ('object', [(name, t)]), ('array', t),
        ('decimal', p, s) or ('atom', NAME)."""
        word = self._word().upper()
        if word == "OBJECT":
            self._expect("<")
            fields = []
            self._skip()
            if self.text.startswith(">", self.pos):
                self.pos += 1
                return ("object", fields)
            while True:
                name = self._name()
                self._expect(":")
                fields.append((name, self.read()))
                self._skip()
                if self.text.startswith(",", self.pos):
                    self.pos += 1
                    continue
                self._expect(">")
                return ("object", fields)
        if word == "ARRAY":
            self._expect("<")
            element = self.read()
            self._expect(">")
            return ("array", element)
        if word == "DECIMAL":
            self._expect("(")
            precision = int(self._word())
            self._expect(",")
            scale = int(self._word())
            self._expect(")")
            return ("decimal", precision, scale)
        return ("atom", word)


def _to_spark(node) -> DataType | None:
    kind = node[0]
    if kind == "object":
        fields = []
        for name, child in node[1]:
            dtype = _to_spark(child)
            if dtype is not None:
                fields.append(StructField(name, dtype, True))
        return StructType(fields) if fields else None
    if kind == "array":
        element = _to_spark(node[1])
        return ArrayType(element if element is not None else StringType(), True)
    if kind == "decimal":
        precision, scale = node[1], node[2]
        if scale > 0:
            return DoubleType()
        # Integers up to 18 digits have names of their own, so this was a fraction.
        return DoubleType() if precision <= 18 else DecimalType(38, 0)
    name = node[1]
    if name in _INTEGER_NAMES:
        return LongType()
    if name in _FRACTION_NAMES:
        return DoubleType()
    if name == "BOOLEAN":
        return BooleanType()
    # STRING, VARIANT (conflicting kinds), VOID (only nulls), dates and the rest.
    return StringType()


def spark_type_from_variant_schema(text: str | None) -> DataType | None:
    """Map merged variant schema text to the type a flat table should use.

    Integers become bigint, fractions and integer/fraction mixes double,
    conflicting kinds and null-only keys string, and objects without fields
    disappear (None). Integers too wide for bigint keep a decimal type so no
    digit is lost.
    """
    if text is None:
        return None
    return _to_spark(_TypeText(text).read())


def _kind(node) -> str | None:
    if node[0] == "decimal":
        # Integers up to 18 digits have names of their own, so shorter decimals were fractions.
        return "integer" if node[2] == 0 and node[1] > 18 else "fraction"
    if node[0] != "atom":
        return node[0]
    if node[1] in _INTEGER_NAMES:
        return "integer"
    if node[1] in _FRACTION_NAMES:
        return "fraction"
    return {"STRING": "string", "BOOLEAN": "boolean"}.get(node[1])


def path_kinds_of_variant_schema(text: str | None) -> list[tuple[str, str]]:
    """Each key path of one object's schema text with the kind of its value; nulls have none."""
    node = ("atom", "VOID") if text is None else _TypeText(text).read()
    found, objects = [], [((), node)] if node[0] == "object" else []
    while objects:
        above, node = objects.pop()
        for name, child in node[1]:
            path, kind = (*above, name), _kind(child)
            if kind:
                found.append((".".join(path), kind))
            if kind == "object":
                objects.append((path, child))
    return found
