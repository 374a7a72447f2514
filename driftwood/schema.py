"""Column roles and declared schemas of the client tables.

The client table describes one phone contact of a bank's deposit campaign. Roles are
configuration, not types: ``day`` is a day number but is treated as a category.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

KEY = "id"
TARGET = "y"

# Configured roles of the client features.
NUMERICAL = ["age", "balance", "duration", "campaign", "pdays", "previous"]
CATEGORICAL = ["job", "marital", "education", "default", "housing", "loan", "contact", "day", "month", "poutcome"]

# The 16 client features in table order.
FEATURES = [
    "age", "job", "marital", "education", "default", "balance", "housing", "loan",
    "contact", "day", "month", "duration", "campaign", "pdays", "previous", "poutcome",
]

# Categorical features stored as text (``day`` is stored as a number).
STRING_CATEGORICAL = [c for c in CATEGORICAL if c != "day"]

# Columns compared for drift: numerical features, categorical features, then the label.
DRIFT_COLUMNS = NUMERICAL + CATEGORICAL + [TARGET]

MISSING = "missing"

_LONG_COLS = {"id", "age", "balance", "day", "duration", "campaign", "pdays", "previous", "y"}


def client_schema(with_label: bool = True) -> T.StructType:
    """Declared schema of the client table (``bank_train``; without ``y`` for ``bank_test``)."""
    cols = [KEY] + FEATURES + ([TARGET] if with_label else [])
    return T.StructType(
        [T.StructField(c, T.LongType() if c in _LONG_COLS else T.StringType(), c != KEY) for c in cols]
    )


def delivery_schema() -> T.StructType:
    """Declared schema of delivered monitoring rows (contact records)."""
    head = [
        T.StructField("record_id", T.LongType(), False),
        T.StructField("event_time", T.TimestampType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("batch_id", T.StringType(), False),
    ]
    rest = [f for f in client_schema(True).fields if f.name != KEY]
    return T.StructType(head + rest)


@dataclass
class Roles:
    """Column roles of a baseline/current pair."""

    numerical: list[str] = field(default_factory=lambda: list(NUMERICAL))
    categorical: list[str] = field(default_factory=lambda: list(CATEGORICAL))
    target: str | None = TARGET

    def columns(self) -> list[str]:
        return self.numerical + self.categorical + ([self.target] if self.target else [])
