"""Render result rows as report lines with Spark expressions.

A template such as ``"Vehicle Make {make}: {triple_count} offences"`` becomes a
``concat`` of literals and columns.  Values print as their plain text form
(numbers in plain decimal) and a null prints as ``None``; ``concat`` alone
would null the whole line and ``format_string`` would print ``null``.
"""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TEXT = "None"


def value_text(column: str) -> Column:
    """Text form of a column's value, ``None`` for null."""
    return F.coalesce(F.col(column).cast("string"), F.lit(NULL_TEXT))


def render_line(template: str) -> Column:
    """A ``Column`` holding ``template`` with each ``{column}`` replaced by that column's text."""
    parts: list[Column] = []
    for literal, field, _spec, _conversion in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if field is not None:
            parts.append(value_text(field))
    return F.concat(*parts) if parts else F.lit("")
