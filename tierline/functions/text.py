"""Text helpers for audit rows: entity keys and readable details."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_text(*cols: str | Column) -> Column:
    """Entity key: each id as decimal text, joined by '/'."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.concat_ws("/", *[p.cast("string") for p in parts])


def as_text(col: str | Column) -> Column:
    """Value as text, NULL printed as an empty string."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit(""))


def quoted(col: str | Column) -> Column:
    """Value as an SQL literal: quotes doubled, NULL printed as NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(
        F.concat(F.lit("'"), F.replace(c.cast("string"), F.lit("'"), F.lit("''")), F.lit("'")),
        F.lit("NULL"),
    )


def describe(*pairs: tuple[str, Column]) -> Column:
    """'name=value, name=value' built from labelled columns."""
    pieces: list[Column] = []
    for i, (label, value) in enumerate(pairs):
        if i:
            pieces.append(F.lit(", "))
        pieces.append(F.lit(f"{label}="))
        pieces.append(value)
    return F.concat(*pieces)


def strip_spaces(col: str | Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other white space stay."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c, F.lit(" "))
