"""A plain-Python model of JSON schema merging, used to check the Spark inference."""

from __future__ import annotations


def _kind(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "fraction"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return "object"
    return "array"


def _type_of(v):
    k = _kind(v)
    if k is None:
        return "null"
    if k == "object":
        return ("struct", {key: _type_of(x) for key, x in v.items()})
    if k == "array":
        merged = "null"
        for x in v:
            merged = _merge(merged, _type_of(x))
        return ("array", merged)
    return {"boolean": "boolean", "integer": "bigint", "fraction": "double", "string": "string"}[k]


def _merge(a, b):
    if a == "null":
        return b
    if b == "null":
        return a
    if a == b:
        return a
    if isinstance(a, str) and isinstance(b, str) and {a, b} == {"bigint", "double"}:
        return "double"
    if isinstance(a, tuple) and isinstance(b, tuple) and a[0] == b[0] == "struct":
        keys = set(a[1]) | set(b[1])
        return ("struct", {k: _merge(a[1].get(k, "null"), b[1].get(k, "null")) for k in keys})
    if isinstance(a, tuple) and isinstance(b, tuple) and a[0] == b[0] == "array":
        return ("array", _merge(a[1], b[1]))
    return "string"


def _is_empty_struct(t) -> bool:
    return isinstance(t, tuple) and t[0] == "struct" and not _struct_fields(t)


def _struct_fields(t) -> list:
    return [(k, _simple(v)) for k, v in sorted(t[1].items()) if not _is_empty_struct(v)]


def _simple(t):
    """Spark's simple type string; null-only values are strings, empty objects vanish."""
    if t == "null":
        return "string"
    if isinstance(t, tuple) and t[0] == "array":
        return "array<string>" if _is_empty_struct(t[1]) else f"array<{_simple(t[1])}>"
    if isinstance(t, tuple) and t[0] == "struct":
        return "struct<" + ",".join(f"{k}:{v}" for k, v in _struct_fields(t)) + ">"
    return t


def _leaves(t, prefix, out):
    if isinstance(t, tuple) and t[0] == "struct":
        for k in sorted(t[1]):
            _leaves(t[1][k], f"{prefix}.{k}" if prefix else k, out)
    else:
        out.append((prefix, _simple(t)))
