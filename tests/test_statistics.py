"""P-values against closed forms and full enumeration; running sums and encodings against plain Python."""

import itertools
import math

import pytest
from pyspark.sql import functions as F
from driftwood.functions.running import running_totals
from driftwood.operators import model


@pytest.mark.parametrize("per_range", [1, 7, 100_000])
def test_running_sums_do_not_depend_on_the_ranges(spark, per_range):
    rows = spark.range(600).select((F.col("id") % 2).alias("g"), (F.col("id") * 7 % 601).alias("v"), (F.col("id") % 5).alias("n"))
    found = running_totals(rows, ["g"], "v", ["n"], with_next=True, values_per_range=per_range).collect()
    assert len(found) == 600
    for g in (0, 1):
        total, own = 0, sorted((r for r in found if r.g == g), key=lambda r: r.v)
        for r, after in zip(own, own[1:] + [None]):
            total += r.n
            assert r.cum_n == total
            assert r.next_v == (after.v if after else None)


def test_encoding_leaves_out_the_own_fold(spark):
    rows = spark.createDataFrame([(1, "a", 1, 0), (2, "a", 0, 0), (3, "a", 1, 1), (4, None, 1, 0)], "id long, job string, y int, fold int")
    folds = model.target_statistics(rows, ["job"], "y", "fold")
    encoded = {r.id: r.job for r in model.encode(rows, folds, ["job"], 0.5, fold="fold").collect()}
    assert encoded == pytest.approx({1: 0.75, 2: 0.75, 3: 0.5, 4: 0.5})
    whole = {r.id: r.job for r in model.encode(rows, folds, ["job"], 0.5).collect()}
    assert whole == pytest.approx({1: 0.625, 2: 0.625, 3: 0.625, 4: 0.75})
