"""Derived columns, projections by role and small joins on client tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwood.schema import CATEGORICAL, FEATURES, KEY, MISSING, NUMERICAL, TARGET

# Score of the number of flags equal to "no": 0, 1, 2 or 3 hits.
FLAG_COLUMNS = ["default", "housing", "loan"]
FLAG_SCORES = [0, 3, 7, 21]


def flag_score_column(df: DataFrame, columns=None, value: str = "no", scores=None) -> Column:
    """``many_no``: the score of how many flag columns equal ``value`` exactly (null never matches).

    If any flag column is absent every row scores the first score (0).
    """
    columns = columns or FLAG_COLUMNS
    scores = scores or FLAG_SCORES
    if any(c not in df.columns for c in columns):
        return F.lit(scores[0]).cast("int")
    hits = sum(F.coalesce((F.col(c) == F.lit(value)).cast("int"), F.lit(0)) for c in columns)
    return F.element_at(F.array(*[F.lit(s) for s in scores]), hits + 1).cast("int")


def add_flag_score(df: DataFrame, name: str = "many_no") -> DataFrame:
    return df.withColumn(name, flag_score_column(df))


def cast_features_string(df: DataFrame, features=None) -> DataFrame:
    """Every feature as text, integers in plain digits, nulls as ``'missing'``."""
    features = [c for c in (features or FEATURES) if c in df.columns]
    cols = []
    for f in df.schema.fields:
        if f.name in features:
            cols.append(F.coalesce(F.col(f.name).cast("string"), F.lit(MISSING)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def split_features_target(df: DataFrame, target: str = TARGET, key: str = KEY) -> tuple[DataFrame, DataFrame]:
    """``(features, labels)``: every column but the target, and ``(key, target)``."""
    if target not in df.columns:
        raise ValueError(f"target column {target!r} is absent")
    return df.drop(target), df.select(key, target)


def _is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.FloatType, T.DoubleType,
                           T.DecimalType))


def select_by_role(baseline: DataFrame, current: DataFrame, numerical=None, categorical=None,
                   target: str | None = TARGET) -> list[tuple[str, str]]:
    """Resolve column roles for a baseline/current pair; returns ``[(column, role)]`` in order.

    Each configured list keeps the columns present in both tables; an empty list is filled from
    types. The target is removed from both lists and appended as categorical.
    """
    common = [c for c in baseline.columns if c in set(current.columns)]
    types = {f.name: f.dataType for f in baseline.schema.fields}
    num = [c for c in (numerical if numerical is not None else NUMERICAL) if c in common]
    cat = [c for c in (categorical if categorical is not None else CATEGORICAL) if c in common]
    if not num:
        num = [c for c in common if _is_numeric(types[c]) and c != KEY]
    if not cat:
        cat = [c for c in common if isinstance(types[c], T.StringType)]
    num = [c for c in num if c != target]
    cat = [c for c in cat if c != target]
    roles = [(c, "numerical") for c in num] + [(c, "categorical") for c in cat]
    if target and target in common:
        roles.append((target, "categorical"))
    return roles


def align_columns(baseline: DataFrame, current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables restricted to their common columns, in baseline order."""
    common = [c for c in baseline.columns if c in set(current.columns)]
    return baseline.select(*common), current.select(*common)


def top_values(df: DataFrame, column: str, k: int) -> DataFrame:
    """The ``k`` most frequent non-null values (ties to the smaller value); at most ``k`` rows."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("cnt"))
    return counts.orderBy(F.col("cnt").desc(), F.col(column).asc()).limit(k)


def filter_top_categories(df: DataFrame, column: str = "job", k: int = 6) -> DataFrame:
    """Rows whose ``column`` value is among its ``k`` most frequent values.

    The top-k table has at most ``k`` rows, so it is broadcast to a semi join.
    """
    top = top_values(df, column, k).select(column)
    return df.join(F.broadcast(top), column, "left_semi").select(*df.columns)


def joint_label_encode(baseline: DataFrame, current: DataFrame, columns=None) -> DataFrame:
    """One vocabulary per column over both tables, codes 0..k-1 in binary string order.

    Returns ``(column, value, code, n_baseline, n_current)``.
    """
    columns = columns or [c for c in CATEGORICAL if c != "day"]

    def long_form(df: DataFrame, side: int) -> DataFrame:
        stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column"),
                                             F.coalesce(F.col(c).cast("string"), F.lit(MISSING)).alias("value"))
                                    for c in columns]))
        return df.select(stack.alias("kv")).select("kv.column", "kv.value", F.lit(side).alias("side"))

    both = long_form(baseline, 0).unionByName(long_form(current, 1))
    counts = both.groupBy("column", "value").agg(
        F.sum((F.col("side") == 0).cast("long")).alias("n_baseline"),
        F.sum((F.col("side") == 1).cast("long")).alias("n_current"),
    )
    # Codes are ranks of values within a column; the window sees only the distinct values.
    w = Window.partitionBy("column").orderBy(F.col("value").cast("binary"))
    return counts.select("column", "value", (F.row_number().over(w) - 1).cast("int").alias("code"),
                         "n_baseline", "n_current")


def attach_labels(features: DataFrame, labels: DataFrame, key: str = KEY) -> DataFrame:
    """Recombine features and labels by key, keeping unmatched rows of either side."""
    return features.join(labels, key, "full")
