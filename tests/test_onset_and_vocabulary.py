"""Start of a drift and standard category values against direct computations. All rows are made up."""

import datetime
import math
import random
from collections import Counter

import pytest

from driftwood.operators.onset import drift_onset
from driftwood.operators.vocabulary import misspelt_values, standardise
from driftwood.plans import ingest
from driftwood.sources.storage import job_dir

START = datetime.datetime(2026, 5, 1, tzinfo=datetime.timezone.utc)


def _ks(a, b):
    return max(abs(sum(x <= v for x in a) / len(a) - sum(x <= v for x in b) / len(b)) for v in {*a, *b})


def _js(a, b):
    p, q = Counter(a), Counter(b)

    def half(own, n):
        shares = [(own[v] / n, (p[v] / len(a) + q[v] / len(b)) / 2) for v in own]
        return sum(x * math.log(x / m) for x, m in shares)

    return math.sqrt(max((half(p, len(a)) + half(q, len(b))) / 2, 0))


def test_onset_is_the_best_split_of_all_days(spark, tmp_path):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        day = rng.randrange(25)
        rows.append((START + datetime.timedelta(days=day, seconds=rng.randrange(86_400)), None if i % 50 == 0 else rng.randint(20, 60) + 15 * (day >= 12),
                     None if i % 40 == 0 else rng.choice(["services", "student"] if day < 16 else ["student", "retired"]), None))
    table = spark.createDataFrame(rows, "event_time timestamp, age long, job string, balance long").repartition(5)
    found = {r.column: r for r in drift_onset(table, ["age", "balance"], ["job"], str(tmp_path)).collect()}
    for column, at, distance in (("age", 1, _ks), ("job", 2, _js)):
        values = [(r[0], "missing" if r[at] is None and column == "job" else r[at]) for r in rows]
        values = [v for v in values if v[1] is not None]
        best = None
        for day in range(7, 19):
            cut = START + datetime.timedelta(days=day)
            before, after = [v for t, v in values if t < cut], [v for t, v in values if t >= cut]
            score = distance(before, after)
            if best is None or score > best[1] + 1e-7:
                best = cut.date(), score, len(before), len(after)
        row = found[column]
        assert (row.onset_day, row.n_before, row.n_after) == (best[0], *best[2:])
        assert row.score == pytest.approx(best[1])
    assert found["balance"].method == "ks" and found["balance"].onset_day is None


def test_onset_needs_two_weeks_of_records(spark, tmp_path):
    table = spark.createDataFrame([(START, 30), (START + datetime.timedelta(days=12), 40)], "event_time timestamp, age long")
    assert [tuple(r) for r in drift_onset(table, ["age"], [], str(tmp_path)).collect()] == [("age", "ks", None, None, None, None)]
    assert drift_onset(table.where("false"), ["age"], [], str(tmp_path)).count() == 1


def test_misspelt_categories_are_put_right(spark):
    jobs = ["admin.", "Admín", "self‑employed", "ｓｔｕｄｅｎｔ", "astronaut", "", None, " services "]
    table = spark.createDataFrame([(i, j, "YES") for i, j in enumerate(jobs)], "id long, job string, loan string")
    clean = standardise(table).orderBy("id").collect()
    assert [r.job for r in clean] == ["admin.", "admin.", "self-employed", "student", "astronaut", "", None, "services"]
    assert {r.loan for r in clean} == {"yes"}
    found = {(r.column, r.value): (r.standard, r.n_rows) for r in misspelt_values([table, table.drop("loan")]).collect()}
    assert found == {("job", "Admín"): ("admin.", 2), ("job", "self‑employed"): ("self-employed", 2), ("job", "ｓｔｕｄｅｎｔ"): ("student", 2),
                     ("job", "astronaut"): (None, 2), ("job", ""): (None, 2), ("job", " services "): ("services", 2), ("loan", "YES"): ("yes", 8)}


def test_cleaned_tables_hold_only_values_without_a_standard(spark, sf001):
    found = ingest.standardise_category_values(spark, sf001).collect()
    again = [spark.read.parquet(job_dir(spark, sf001, "standard_values", f"{name}.parquet")) for name in ("bank_train", "bank_test", "monitoring_batches")]
    assert sorted(map(tuple, misspelt_values(again).collect())) == sorted(tuple(r) for r in found if r.standard is None)
    assert again[0].count() == spark.read.parquet(f"{sf001}/bank_train.parquet").count()
