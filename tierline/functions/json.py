"""Strict typing of JSON documents.

Typed ``from_json`` turns a bad value into NULL, which would hide a broken
document.  Instead every leaf is read as text (a JSON number keeps its
digits, a string its exact characters) and then cast with ANSI casts, which
fail on a fraction for an integer, on overflow and on bad text, and round
decimals half away from zero.  ``try_cast`` gives the same typing without
failing, for reports of what would break.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Field:
    """A JSON path (dot separated), the output column and its Spark type."""

    path: str
    name: str
    dtype: str


def string_leaf_schema(fields: list[Field], arrays: dict[str, list[Field]] | None = None) -> str:
    """DDL of a struct whose leaves are all strings, nested along the paths.

    ``arrays`` maps a key to the fields of the objects in an array under it.
    """
    tree: dict = {}
    for f in fields:
        node = tree
        parts = f.path.split(".")
        for p in parts[:-1]:
            node = node.setdefault(p, {})
        node.setdefault(parts[-1], "string")
    for key, elem_fields in (arrays or {}).items():
        tree[key] = ("array", string_leaf_schema(elem_fields))

    def render(node: dict) -> str:
        items = []
        for k, v in node.items():
            if isinstance(v, tuple):
                items.append(f"`{k}`: array<{v[1]}>")
            elif isinstance(v, dict):
                items.append(f"`{k}`: {render(v)}")
            else:
                items.append(f"`{k}`: string")
        return "struct<" + ", ".join(items) + ">"

    return render(tree)


def parse_strings(doc: Column, schema: str, strict: bool = True) -> Column:
    """Parse a JSON text column with string leaves; FAILFAST on malformed JSON."""
    return F.from_json(doc, schema, {"mode": "FAILFAST" if strict else "PERMISSIVE"})


def leaf(struct: Column, path: str) -> Column:
    col = struct
    for p in path.split("."):
        col = col.getField(p)
    return col


def typed(raw: Column, dtype: str, strict: bool = True) -> Column:
    """Cast a text leaf; ``strict`` fails the job on a bad value."""
    if dtype == "string":
        return raw
    return raw.cast(dtype) if strict else raw.try_cast(dtype)


def cast_fails(raw: Column, dtype: str) -> Column:
    """True when a present text value cannot be cast to ``dtype``."""
    if dtype == "string":
        return F.lit(False)
    return raw.isNotNull() & raw.try_cast(dtype).isNull()


def project(struct: Column, fields: list[Field], strict: bool = True) -> list[Column]:
    """Typed, renamed columns for each field of a parsed document."""
    return [typed(leaf(struct, f.path), f.dtype, strict).alias(f.name) for f in fields]
