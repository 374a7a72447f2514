"""Calibration, validity rules, landing files and daily alerts against direct computations."""

import datetime
import math
import random

import pyarrow as pa
import pyarrow.parquet
import pytest
from pyspark.sql import functions as F

from driftwood.operators import drift, profile
from driftwood.operators.calibrate import isotonic_calibration
from driftwood.operators.validity import CLIENT_RULES, with_violations
from driftwood.plans import  monitoring, perturbation, profiling
from driftwood.sources.keyed import bucket_folders, merge_keyed, read_keyed
from driftwood.sources.storage import job_dir


@pytest.mark.parametrize("seed", [1, 2])
def test_calibration_equals_its_definition(spark, tmp_path, seed):
    rng = random.Random(seed)
    rows = [(rng.randint(0, 60) / 60, int(rng.random() < rng.random())) for _ in range(400)] + [(None, 1), (0.5, None)]
    found = isotonic_calibration(spark.createDataFrame(rows, "score double, label int").repartition(7), str(tmp_path)).orderBy("score").collect()
    table = {}
    for score, label in rows[:400]:
        n, p = table.get(score, (0, 0))
        table[score] = n + 1, p + label
    counts = [table[s] for s in sorted(table)]

    def share(a, b):
        return sum(p for _, p in counts[a:b + 1]) / sum(n for n, _ in counts[a:b + 1])

    best = [max(min(share(a, b) for b in range(i, len(counts))) for a in range(i + 1)) for i in range(len(counts))]
    assert [(r.score, r.n, r.positives) for r in found] == [(s, *table[s]) for s in sorted(table)]
    assert [r.calibrated for r in found] == pytest.approx(best)


def test_calibration_without_scores(spark, tmp_path):
    assert isotonic_calibration(spark.createDataFrame([], "score double, label int"), str(tmp_path)).count() == 0


def test_validity_rules(spark):
    columns = "id long, age long, marital string, default string, day long, pdays long, previous long, y long"
    rows = [(1, 18, "single", "no", 31, -1, 0, 1), (2, 17, "Single", "no ", 0, -1, 2, 2), (3, None, None, None, None, None, 3, None),
            (4, 100, "married", "yes", 1, 0, -1, 0), (4, 100, "married", "yes", 1, 0, -1, 0)]
    found = with_violations(spark.createDataFrame(rows, columns), {c: r for c, r in CLIENT_RULES.items() if c in columns})
    assert [r.violations for r in found.orderBy("id").collect()] == [
        [], ["age", "marital", "default", "day", "previous", "y"], [], ["pdays", "previous"], ["pdays", "previous"]]


def test_quarantine_splits_the_table_without_changing_it(spark, odd_dir):
    found = profiling.quarantine_invalid_clients(spark, odd_dir)
    written = spark.read.parquet(job_dir(spark, odd_dir, "checked_clients"))
    clients = spark.read.parquet(f"{odd_dir}/bank_train.parquet")
    back = written.select(*clients.columns)
    assert back.exceptAll(clients).count() == clients.exceptAll(back).count() == 0
    assert 0 < found.count() == written.where("size(violations) > 0").count()


def test_landing_files_are_compared_like_tables(spark, sf001, tmp_path):
    clients = spark.read.parquet(f"{sf001}/bank_train.parquet")
    clients.write.parquet(str(tmp_path / "bank_train.parquet"))
    spark.read.parquet(f"{sf001}/gate_thresholds.parquet").write.parquet(str(tmp_path / "gate_thresholds.parquet"))
    part = clients.where("id % 9 = 0").select("y", "age", "job", "balance", "id").withColumn("y", F.lit(None).cast("long"))
    frame = part.toPandas()
    buffer = pa.BufferOutputStream()
    pa.parquet.write_table(pa.table({c: pa.array(frame[c], pa.string() if c == "job" else pa.int64(), from_pandas=True) for c in frame}), buffer)
    text = frame.drop(columns="y").astype({c: "Int64" for c in ("age", "balance", "id")}).to_csv(index=False, lineterminator="\r\n").encode()
    files = {"landing/a.parquet": buffer.getvalue().to_pybytes(), "landing/b.csv": text, "landing/c.CSV": text, "landing/d.parquet": b"no table",
             "landing/e.csv": b"age,job\nold,admin.\n", "landing/f.csv": b"job,y\n", "archives/g.csv": text}
    raw = spark.createDataFrame([(f"/data/raw/{p}", bytearray(c)) for p, c in files.items()], "path string, content binary")
    raw.write.parquet(str(tmp_path / "raw_files.parquet"))
    roles = [("age", "numerical"), ("balance", "numerical"), ("job", "categorical")]
    drifted = sorted(r.column for r in drift.drift_report(clients, part, roles).where("drifted").collect())
    found = {r.path.rsplit("/", 1)[1]: tuple(r)[1:] for r in monitoring.landing_file_drift(spark, str(tmp_path)).collect()}
    assert found == {
        "a.parquet": (len(frame), 4, len(drifted) / 4, drifted, False, None), "b.csv": (len(frame), 3, len(drifted) / 3, drifted, None, None),
        "c.CSV": (None,) * 5 + ("unsupported suffix",), "d.parquet": (None,) * 5 + ("unreadable",), "e.csv": (None,) * 5 + ("unreadable",),
        "f.csv": (0, 2, 0.0, [], False, None)}


def test_columns_without_values_keep_their_row(spark):
    rows = spark.createDataFrame([(i, None, None) for i in range(20)], "age long, y long, day long")
    roles = [("age", "numerical"), ("day", "categorical"), ("y", "categorical")]
    report = {r.column: r for r in drift.drift_report(rows, rows, roles, methods={"age": ("wasserstein", 0.2)}).collect()}
    assert set(report) == {"age", "day", "y"} and report["age"].method == "wasserstein" and report["age"].threshold == 0.2
    assert (report["y"].n_distinct, report["y"].score, report["y"].drifted) == (0, None, False)
    target = drift.drift_report(rows, rows, roles[2:])
    verdict = drift.drift_verdict(drift.drift_report(rows, rows, roles), drift.drift_tests(drift.drift_report(rows, rows, roles)), target).collect()
    assert len(verdict) == 1 and not verdict[0].target_drift_detected


def test_merges_rewrite_only_the_buckets_they_touch_and_show_in_one_step(spark, tmp_path):
    def latest(rows):
        return rows.groupBy("k").agg(F.max("v").alias("v"))

    path = str(tmp_path)
    rows = spark.createDataFrame([(k, 1) for k in range(50)], "k long, v long")
    merge_keyed(rows.limit(0), path, "k", latest, 8)
    assert read_keyed(spark, path, rows.schema).count() == 0
    merge_keyed(rows, path, "k", latest, 8)
    before = bucket_folders(spark, path)
    change = spark.createDataFrame([(3, 2), (3, 0), (77, 5)], rows.schema)
    # A version whose write did not end, and rows of a merge that stopped before its version, change nothing.
    rows.withColumn("v", F.lit(9)).write.parquet(f"{path}/data/stopped/bucket=0")
    (tmp_path / "versions" / "000000000002").mkdir()
    assert read_keyed(spark, path, rows.schema).where("v = 1").count() == 50
    for _ in range(2):
        merge_keyed(change, path, "k", latest, 8)
        after = bucket_folders(spark, path)
        assert 1 <= sum(after[b] != before.get(b) for b in after) <= 2
        assert {(r.k, r.v) for r in read_keyed(spark, path, rows.schema).collect()} == {(k, 2 if k == 3 else 1) for k in range(50)} | {(77, 5)}


def test_violin_points_and_densities(spark):
    rows = [(1, float(v)) for v in (1, 2, 4)] + [(0, 5.0), (0, 5.0), (2, None), (None, 9.0)]
    found = profile.violin_by_class(spark.createDataFrame(rows, "y long, x double"), ["x"], "y", 5).orderBy("y", "point").collect()
    assert tuple(found[0]) == ("x", 0, 0, 5.0, None) and len(found) == 6
    h = math.sqrt(7 / 3) * 3 ** -0.2
    for i, row in enumerate(found[1:]):
        x = 1 - 2 * h + i * (3 + 4 * h) / 4
        density = sum(math.exp(-((x - v) / h) ** 2 / 2) for v in (1, 2, 4)) / (3 * h * math.sqrt(2 * math.pi))
        assert (row.x, row.density) == (pytest.approx(x), pytest.approx(density))


def test_scenarios_without_a_rejected_spec_are_written(spark, data_root):
    folder = f"{data_root}/sf0.001"
    faults = perturbation.drift_scenario_report(spark, folder).collect()
    assert {r.spec_id: r.reason for r in faults} == {112: "wrong type", 113: "target", 114: "absent column", 115: "unknown drift_type", 117: "repeated"}
    written = {r.scenario for r in perturbation.make_drift_scenarios(spark, folder).select("scenario").distinct().collect()}
    names = {r.scenario for r in spark.read.parquet(f"{folder}/drift_specs.parquet").collect()}
    assert written == names - {r.scenario for r in faults if r.scenario_rejected}


def test_monitoring_refuses_unknown_suffixes(spark, data_root):
    with pytest.raises(ValueError, match="unsupported suffix"):
        monitoring.drift_monitoring_run(spark, f"{data_root}/sf0.001", baseline_file="bank_train.txt")
