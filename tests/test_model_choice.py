"""Tuning by cross-validation, explanations of single scores, and segments with weak accuracy."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from driftwood.operators import model as md
from driftwood.operators.segments import weak_segments
from driftwood.plans import explanation, training
from driftwood.schema import FEATURES, KEY, NUMERICAL, TARGET


@pytest.fixture(scope="module")
def train_rows(spark, data_root):
    return training.ensure_splits(spark, f"{data_root}/sf0.001").where("split = 'train'").drop("split")


def test_splits_are_read_without_a_join_and_set_bad_rows_aside(spark, tmp_path):
    features = [T.StructField(f, T.LongType() if f in NUMERICAL else T.StringType()) for f in FEATURES]
    schema = T.StructType([T.StructField(KEY, T.LongType()), *features, T.StructField(TARGET, T.LongType())])

    def client(key, label, age=30):
        return (key, *[(age if f == "age" else 1) if f in NUMERICAL else "no" for f in FEATURES], label)

    good = [client(i, i % 2) for i in range(20)]
    bad = [client(50, 0), client(50, 1), client(51, None), client(None, 1), client(None, 0)]
    # An id that has one labelled row is kept, and so is one whose rows are verbatim copies.
    rows = good + bad + [client(3, None), client(4, 0)]
    kept, aside = training.prepare_splits(spark.createDataFrame(rows, schema), f"{tmp_path}/splits")
    assert sorted(r[KEY] for r in kept.collect()) == list(range(20))
    assert sorted(map(str, aside.select(KEY, TARGET).collect())) == sorted(
        f"Row(id={k}, y={y})" for k, y in [(50, 0), (50, 1), (51, None), (None, 1), (None, 0), (3, None)])
    assert "Join" not in kept._jdf.queryExecution().optimizedPlan().toString()


def test_encoding_by_few_values_leaves_rows_in_place(spark):
    rows = spark.createDataFrame([(i, "a" if i % 3 else None, i % 2) for i in range(12)], "id long, c string, y int")
    stats = md.target_statistics(rows, ["c"], "y")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        encoded = md.encode(rows, stats, ["c"], 0.5, suffix="_rate")
        plan = encoded._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert {r["c"]: r["c_rate"] for r in encoded.collect()} == {"a": 4.5 / 9, None: 2.5 / 5}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_contributions_add_up_to_the_score(spark, train_rows, tmp_path):
    training.train_model(spark, train_rows, f"{tmp_path}/model")
    model = training.load_model(spark, f"{tmp_path}/model")
    clients = train_rows.drop(TARGET, "many_no").limit(30)
    # Made up for the test: a client with an unknown job and no month, and one that equals another but for the id.
    odd = clients.limit(1).withColumn("job", F.lit("astronaut")).withColumn("month", F.lit(None).cast("string"))
    clients = clients.unionByName(odd.withColumn(KEY, F.lit(-1).cast("long"))).unionByName(odd.withColumn(KEY, F.lit(-2).cast("long")))
    explained, base = explanation.score_contributions(spark, model, clients)
    rows = {r[KEY]: r for r in explained.collect()}
    assert len(rows) == 32
    for r in rows.values():
        assert len(r["contributions"]) == 17
        log_odds = math.log(r["score"] / (1 - r["score"]))
        assert sum(c["contribution"] for c in r["contributions"]) + base == pytest.approx(log_odds, abs=1e-9)
    assert {c["feature"]: c["value"] for c in rows[-1]["contributions"]}["month"] == "missing"

    first = {}
    for r in explanation.strongest_contributions(explained).orderBy(KEY, "rank").collect():
        first.setdefault(r[KEY], []).append((r["rank"], r["feature"], r["value"]))
    assert first[-1] == first[-2]
    for key, found in first.items():
        order = sorted(rows[key]["contributions"], key=lambda c: (-round(abs(c["contribution"]), 9), c["feature"]))
        assert found == [(i + 1, c["feature"], c["value"]) for i, c in enumerate(order[:3])]


def test_weak_segments_of_few_rows(spark, tmp_path):
    # 100 rows: wrong where a is null and b is 1, right elsewhere, but for one missing prediction.
    rows = [(1, None if i == 3 else 0 if i < 20 and i % 2 == 0 else 1, None if i < 20 else "x", 1 - i % 2) for i in range(100)]
    scored = spark.createDataFrame(rows, "label int, prediction int, a string, b int")
    found = {(r["value_1"], r["value_2"]): r for r in weak_segments(scored, ["a", "b"], f"{tmp_path}/w").collect()}
    assert set(found) == {("missing", None), ("1", None), ("missing", "1")}
    assert found["missing", "1"]["accuracy"] == 0 and found["missing", "1"]["n"] == 10
    assert found["missing", None]["accuracy_gap"] == pytest.approx(0.89 - 0.45)
    assert weak_segments(scored.limit(0), ["a", "b"], f"{tmp_path}/e").count() == 0


def test_a_task_fits_a_bounded_number_of_rows(spark, monkeypatch):
    fitted = []
    monkeypatch.setattr(md, "FIT_ROWS", 100)
    monkeypatch.setattr(md.GBTClassifier, "fit", lambda self, rows: fitted.append((rows.rdd.getNumPartitions(), rows.count())))
    md.fit_classifier(spark.range(1000).coalesce(1).selectExpr("id % 7 + 0D AS x", "id % 2 AS y"), ["x"], "y")
    assert fitted == [(10, 1000)]


def test_the_rows_to_train_on_are_stored_once(spark, train_rows, tmp_path, monkeypatch):
    read = []

    def encode(spark, rows, *_):
        read.append(rows.inputFiles())
        raise InterruptedError

    monkeypatch.setattr(training, "encode_training_rows", encode)
    with pytest.raises(InterruptedError):
        training.train_model(spark, train_rows, f"{tmp_path}/model")
    assert read[0] and all(f"{tmp_path}/model_work/" in path for path in read[0])


def _counted(spark, rows, schema):
    """The rows, and a counter of how often one of them is read."""
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    return spark.createDataFrame(rows, schema).mapInPandas(count, schema), read


def test_robustness_scores_all_scenarios_together(spark, tmp_path):
    class Model:
        def score(self, rows):
            score = F.col("age") / 100
            return rows.withColumn("score", score).withColumn("prediction", (score >= 0.5).cast("int"))

    schema = "id long, age double, y double"
    base, read = _counted(spark, [(1, 10.0, 0.0), (2, 90.0, 1.0), (3, 20.0, None)], schema)
    changed = [("turned", 1, 90.0, 0.0), ("turned", 2, 10.0, 1.3), ("unknown", 1, 10.0, 0.0)]
    scenarios = spark.createDataFrame(changed, f"scenario string, {schema}")
    found = training.model_robustness(spark, Model(), base, scenarios, ["turned"], str(tmp_path)).collect()
    assert sorted(tuple(r) for r in found) == [("baseline", 2, 1.0, 1.0, 0.0), ("turned", 2, 0.0, 0.0, 1.0)]
    assert read.value == 3


def test_no_task_gets_far_more_rows_than_allowed(spark):
    # Five partitions, but one of them holds nearly all rows.
    uneven = spark.range(0, 4000, 1, 1).union(spark.range(4000, 4004, 1, 4))
    sizes = [r["count"] for r in md.spread_rows(uneven, 1000).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 4004 and max(sizes) <= 1010
    assert md.spread_rows(uneven, 4000).rdd.getNumPartitions() == 5
