"""Standard values of the categorical columns, and the misspelt forms that mean them."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The values that the data dictionary allows.
STANDARD_VALUES = {
    "job": ["admin.", "blue-collar", "entrepreneur", "housemaid", "management", "retired", "self-employed", "services", "student",
            "technician", "unemployed", "unknown"],
    "marital": ["married", "single", "divorced"],
    "education": ["primary", "secondary", "tertiary", "unknown"],
    "default": ["yes", "no"],
    "housing": ["yes", "no"],
    "loan": ["yes", "no"],
    "contact": ["cellular", "telephone", "unknown"],
    "month": ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"],
    "poutcome": ["unknown", "failure", "other", "success"],
}


def letters_and_digits(text: str) -> str:
    """The letters and digits of a text without case, accents and compatibility forms."""
    plain = unicodedata.normalize("NFKD", unicodedata.normalize("NFKD", text).casefold())
    return "".join(c for c in plain if c.isalnum())


def standard_value(column: str, value: Column, standard: dict[str, list[str]] = STANDARD_VALUES) -> Column:
    """The standard value of ``column`` with the letters and digits of ``value``; null if there is none."""
    known = {letters_and_digits(v): v for v in standard[column]}

    @F.pandas_udf("string")
    def matched(values: pd.Series) -> pd.Series:
        found = {v: known.get(letters_and_digits(v)) for v in values.dropna().unique()}
        return pd.Series([found.get(v) for v in values], dtype=object)

    return matched(value)


def standardise(df: DataFrame, standard: dict[str, list[str]] = STANDARD_VALUES) -> DataFrame:
    """``df`` with misspelt values replaced by the standard ones; values that match none, nulls and other columns stay."""
    return df.withColumns({c: F.coalesce(standard_value(c, F.col(c), standard), F.col(c)) for c in df.columns if c in standard})


def misspelt_values(tables: list[DataFrame], standard: dict[str, list[str]] = STANDARD_VALUES) -> DataFrame:
    """``column, value, standard, n_rows``: every value over all ``tables`` that isn't exactly a standard one.

    Values are counted before they are compared, so each distinct value is matched once.
    """
    counted = None
    for df in tables:
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in df.columns if c in standard]))
        rows = df.select(cells.alias("cell")).groupBy("cell.column", "cell.value").agg(F.count("*").alias("n_rows"))
        counted = rows if counted is None else counted.unionByName(rows)
    counted = counted.where("value is not null").groupBy("column", "value").agg(F.sum("n_rows").alias("n_rows"))
    match = F.coalesce(*[F.when(F.col("column") == c, standard_value(c, F.col("value"), standard)) for c in standard])
    exact = F.coalesce(F.col("standard") == F.col("value"), F.lit(False))
    return counted.withColumn("standard", match).where(~exact).select("column", "value", "standard", "n_rows")
