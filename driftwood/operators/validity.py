"""Validity rules kept as data, checked in one pass over a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _one_of(column: str, values: str) -> str:
    return f"`{column}` in ({', '.join(repr(v) for v in values.split())})"


#: What the data dictionary expects of each client column, as SQL conditions. Job, balance and id may hold anything.
CLIENT_RULES = {
    "age": "age between 18 and 100",
    "marital": _one_of("marital", "married single divorced"),
    "education": _one_of("education", "primary secondary tertiary unknown"),
    "default": _one_of("default", "yes no"),
    "housing": _one_of("housing", "yes no"),
    "loan": _one_of("loan", "yes no"),
    "contact": _one_of("contact", "cellular telephone unknown"),
    "day": "day between 1 and 31",
    "month": _one_of("month", "jan feb mar apr may jun jul aug sep oct nov dec"),
    "duration": "duration >= 0",
    "campaign": "campaign >= 1",
    "pdays": "pdays = -1 or pdays >= 1",
    "previous": "previous >= 0 and (previous = 0 or pdays <> -1)",
    "poutcome": _one_of("poutcome", "unknown failure other success"),
    "y": "y in (0, 1)",
}


def with_violations(table: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``table`` with ``violations``: the columns whose rule is false, in table order; a null breaks no rule."""
    broken = [F.when(~F.expr(rules[c]), F.lit(c)) for c in table.columns if c in rules]
    return table.withColumn("violations", F.array_compact(F.array(*broken)).cast("array<string>"))
