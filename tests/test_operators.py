"""Hand-computed cases and laws of the operators, on small tables built here."""

import math
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from driftwood.operators import drift as dr
from driftwood.operators import evaluate as ev
from driftwood.operators import profile as prof
from driftwood.operators.features import add_flag_score
from driftwood.operators.sampling import (exact_count, largest_remainder, random_split, sample_exact,
                                          stratified_kfold, stratified_split)


def test_flag_score_cases(spark):
    rows = [(1, "no", "no", "no"), (2, "no", "no", "yes"), (3, "no", None, "yes"), (4, "No", "yes", "yes"),
            (5, " no", "no", "NO")]
    df = spark.createDataFrame(rows, "id long, default string, housing string, loan string")
    got = {r["id"]: r["many_no"] for r in add_flag_score(df).collect()}
    assert got == {1: 21, 2: 7, 3: 3, 4: 0, 5: 3}
    no_loan = spark.createDataFrame([(1, "no", "no")], "id long, default string, housing string")
    assert add_flag_score(no_loan).first()["many_no"] == 0


def test_describe_small_column(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 10]] + [(None,)], "x double")
    r = prof.describe_numeric(df, ["x"]).first()
    assert r["count"] == 5
    assert r["mean"] == pytest.approx(4.0)
    assert r["std"] == pytest.approx(3.535534, abs=1e-6)
    assert (r["q25"], r["q50"], r["q75"]) == (2.0, 3.0, 4.0)
    assert r["skewness"] == pytest.approx(1.697056, abs=1e-6)
    assert r["kurtosis"] == pytest.approx(3.152, abs=1e-3)


def test_describe_constant_column_has_zero_shape(spark):
    df = spark.createDataFrame([(7.0,)] * 5, "x double")
    r = prof.describe_numeric(df, ["x"]).first()
    assert r["skewness"] == 0.0 and r["kurtosis"] == 0.0


def _scored(spark, labels, scores, threshold=0.5):
    rows = [(i, lab, s, int(s >= threshold)) for i, (lab, s) in enumerate(zip(labels, scores))]
    return spark.createDataFrame(rows, "id long, label long, score double, prediction long")


def test_curves_shape(spark):
    scored = _scored(spark, [0, 0, 1, 1, 1, 0], [0.1, 0.4, 0.35, 0.8, 0.8, 0.9])
    pr = sorted(ev.pr_curve(scored).collect(), key=lambda r: r["point"])
    assert pr[-1]["threshold"] is None and pr[-1]["recall"] == 0.0 and pr[-1]["precision"] == 1.0
    assert [r["point"] for r in pr] == list(range(len(pr)))
    roc = sorted(ev.roc_curve(scored).collect(), key=lambda r: r["point"])
    assert (roc[0]["fpr"], roc[0]["tpr"]) == (0.0, 0.0)
    assert (roc[-1]["fpr"], roc[-1]["tpr"]) == (1.0, 1.0)


def _pair_values(spark, base, cur, column="x"):
    b = spark.createDataFrame([(float(v),) for v in base], f"{column} double")
    c = spark.createDataFrame([(float(v),) for v in cur], f"{column} double")
    return dr.value_table(b, c, [(column, "numerical")])


def test_wasserstein_and_ks_small(spark):
    vt = _pair_values(spark, [1, 2, 3, 4], [2, 3, 4, 5])
    assert dr.wasserstein(vt).first()["score"] == pytest.approx(0.894427, abs=1e-6)
    assert dr.kolmogorov_smirnov(vt).first()["statistic"] == pytest.approx(0.25)


def test_identical_sides_have_no_drift(spark):
    vals = [1, 5, 5, 7, 9, 12, 12, 12]
    vt = _pair_values(spark, vals, vals)
    assert dr.wasserstein(vt).first()["score"] == pytest.approx(0.0)
    assert dr.kolmogorov_smirnov(vt).first()["statistic"] == pytest.approx(0.0)


def _category_counts(spark, base, cur):
    b = spark.createDataFrame([(k,) for k, n in base.items() for _ in range(n)], "c string")
    c = spark.createDataFrame([(k,) for k, n in cur.items() for _ in range(n)], "c string")
    return dr.value_table(b, c, [("c", "categorical")])


def test_jensen_shannon_and_z_small(spark):
    vt = _category_counts(spark, {"a": 50, "b": 50}, {"a": 80, "b": 20})
    assert dr.jensen_shannon(vt).first()["score"] == pytest.approx(0.225104, abs=1e-6)
    z = dr.z_test(vt).first()
    assert abs(z["z"]) == pytest.approx(4.447496, abs=1e-6)
    assert z["p_value"] == pytest.approx(8.69e-06, rel=1e-2)


def test_chi_square_small(spark):
    vt = _category_counts(spark, {"a": 50, "b": 30, "c": 20}, {"a": 40, "b": 40, "c": 20})
    r = dr.chi_square(vt).first()
    assert r["statistic"] == pytest.approx(5.333333, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.069483, abs=1e-6)


def test_chi_square_unseen_value(spark):
    vt = _category_counts(spark, {"a": 5, "b": 5}, {"a": 5, "z": 1})
    r = dr.chi_square(vt).first()
    assert r["statistic"] is None and r["p_value"] == 0.0


def test_stratified_split_quotas(spark):
    rows = [(i, 0) for i in range(7)] + [(i, 1) for i in range(7, 10)]
    df = spark.createDataFrame(rows, "id long, y long")
    out = stratified_split(df, "y", "id", 0.2, 42).collect()
    train = [r["y"] for r in out if r["split"] == "train"]
    assert sorted(train) == [0] * 6 + [1] * 2
    assert len(out) == 10


def test_split_sizes_do_not_depend_on_partitioning(spark):
    df = spark.range(1003).select(F.col("id"), (F.col("id") % 7 == 0).cast("long").alias("y"))
    a = {r["id"]: r["split"] for r in stratified_split(df, "y", "id").collect()}
    b = {r["id"]: r["split"] for r in stratified_split(df.repartition(13), "y", "id").collect()}
    assert a == b
    assert sum(1 for s in a.values() if s == "test") == exact_count(1003, 0.2)
    r = random_split(df, "id").where("split = 'test'").count()
    assert r == math.ceil(1003 * 0.2)


def test_exact_count_and_largest_remainder():
    assert exact_count(15, 0.2) == 3
    assert largest_remainder(8, {0: 7, 1: 3}) == {0: 6, 1: 2}
    assert sum(largest_remainder(11, {0: 5, 1: 5, 2: 5}).values()) == 11


def test_kfold_balance(spark):
    df = spark.range(101).select("id", (F.col("id") % 3 == 0).cast("long").alias("y"))
    out = stratified_kfold(df, "y", "id", 2, 0).collect()
    per = {}
    for r in out:
        per.setdefault((r["y"], r["fold"]), 0)
        per[(r["y"], r["fold"])] += 1
    for y in (0, 1):
        assert abs(per[(y, 0)] - per[(y, 1)]) <= 1
    total0 = sum(v for (y, f), v in per.items() if f == 0)
    assert abs(total0 - (101 - total0)) <= 1


def test_sample_exact_size_and_distinct(spark):
    df = spark.range(500).withColumnRenamed("id", "id")
    s = sample_exact(df, 120, "id").collect()
    assert len(s) == 120 and len({r["id"] for r in s}) == 120
    assert sample_exact(df, 10_000, "id").count() == 500


def test_box_stats_whiskers(spark):
    df = spark.createDataFrame([(0, float(v)) for v in [1, 2, 3, 4, 100]], "y long, v double")
    r = prof.box_stats(df, ["v"], "y").first()
    assert (r["q1"], r["median"], r["q3"]) == (2.0, 3.0, 4.0)
    assert r["upper_whisker"] == 4.0 and r["lower_whisker"] == 1.0 and r["n_outliers"] == 1


def test_histogram_counts_sum_to_rows(spark):
    rows = [(i % 2, float(v)) for i, v in enumerate(np.random.default_rng(1).normal(0, 1, 300))]
    df = spark.createDataFrame(rows, "y long, v double")
    h = prof.histogram_by_class(df, ["v"], "y")
    sums = {r["y"]: r["s"] for r in h.groupBy("y").agg(F.sum("count").alias("s")).collect()}
    assert sums == {0: 150, 1: 150}


def test_heavy_hitters_match_exact_counts(spark):
    # A skewed made-up column: one value holds a third of the rows, a few others 2-5%, many rare.
    rng = np.random.default_rng(7)
    vals = (["hot"] * 3000 + [f"warm{i}" for i in range(5) for _ in range(200 + 60 * i)]
            + [f"rare{i}" for i in rng.integers(0, 5000, 5400)] + [None] * 150)
    df = spark.createDataFrame([(v,) for v in vals], "c string").repartition(7)
    got = {r["value"]: r["est_count"] for r in prof.heavy_hitters(df, "c", 0.01, 1000).collect()}
    counts = {}
    for v in vals:
        counts[v] = counts.get(v, 0) + 1
    want = {v: c for v, c in counts.items() if c > 0.01 * len(vals)}
    assert got == want


def test_heavy_hitters_hold_few_counts_however_many_values_there_are():
    held = prof._partition_candidates(20)
    hot = ["hot"] * 100
    batches = (pd.DataFrame({"v": hot + [f"{batch}-{i}" for i in range(900)]}) for batch in range(300))
    tracemalloc.start()
    found = pd.concat(held(batches)).set_index("v")["c"]
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert 300 * 100 - 300 * 1000 / 21 <= found["hot"] <= 300 * 100
    assert len(found) <= 20 and most < 3_000_000
