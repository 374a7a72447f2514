"""Classification metrics, curves and gates over scored tables.

A scored table has a 0/1 ``label``, a ``score`` and a 0/1 ``prediction``, plus optional group
columns (a day, a model version). Curve-based metrics share one table: positives and negatives
per distinct score, with running sums in descending score order giving ``tp`` and ``fp``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.functions.running import running_totals


def _div(a: Column, b: Column) -> Column:
    """``a / b`` with ``0/0`` (and ``x/0``) as 0."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def confusion_counts(scored: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """``(groups..., n, positives, tp, fp, tn, fn)`` with class 1 positive."""
    groups = groups or []
    lab, pred = F.col("label"), F.col("prediction")
    return scored.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(lab == 1).alias("positives"),
        F.count_if((lab == 1) & (pred == 1)).alias("tp"),
        F.count_if((lab == 0) & (pred == 1)).alias("fp"),
        F.count_if((lab == 0) & (pred == 0)).alias("tn"),
        F.count_if((lab == 1) & (pred == 0)).alias("fn"),
    )


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Count per actual and predicted class, the four cells always present."""
    c = confusion_counts(scored)
    cells = [(1, 1, "tp"), (0, 1, "fp"), (0, 0, "tn"), (1, 0, "fn")]
    return c.select(F.explode(F.array(*[
        F.struct(F.lit(a).cast("long").alias("actual"), F.lit(p).cast("long").alias("predicted"),
                 F.col(k).cast("long").alias("count")) for a, p, k in cells])).alias("c")).select("c.*")


def prf_columns() -> list[Column]:
    """Per-class and support-weighted precision, recall and F1 from confusion counts."""
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    p1, r1 = _div(tp, tp + fp), _div(tp, tp + fn)
    p0, r0 = _div(tn, tn + fn), _div(tn, tn + fp)
    f1 = _div(2 * p1 * r1, p1 + r1)
    f0 = _div(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    n = s1 + s0
    return [
        _div(tp + tn, n).alias("accuracy"),
        _div(p0 * s0 + p1 * s1, n).alias("precision_weighted"),
        _div(r0 * s0 + r1 * s1, n).alias("recall_weighted"),
        _div(f0 * s0 + f1 * s1, n).alias("f1_weighted"),
        p0.alias("precision_0"), r0.alias("recall_0"), f0.alias("f1_0"),
        p1.alias("precision_1"), r1.alias("recall_1"), f1.alias("f1_1"),
    ]


def weighted_prf(scored: DataFrame) -> DataFrame:
    """Rows for class '0', '1' and 'weighted': precision, recall, F1 and support."""
    c = confusion_counts(scored).select("*", *prf_columns())
    rows = [
        ("0", "precision_0", "recall_0", "f1_0", F.col("tn") + F.col("fp")),
        ("1", "precision_1", "recall_1", "f1_1", F.col("tp") + F.col("fn")),
        ("weighted", "precision_weighted", "recall_weighted", "f1_weighted", F.col("n")),
    ]
    return c.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("class"), F.col(p).alias("precision"), F.col(r).alias("recall"),
                 F.col(f).alias("f1"), s.cast("long").alias("support")) for k, p, r, f, s in rows])).alias("r")
    ).select("r.*")


def score_counts(scored: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """Positives and negatives per distinct score, with running ``tp``/``fp`` (score ≥ t) and
    class totals ``P``/``N`` per group.

    The counts are stored first: the running sums read them several times, and each time would score all rows again."""
    groups = groups or []
    per = scored.groupBy(*groups, "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")).checkpoint()
    run = running_totals(per, groups, "score", ["pos", "neg"], descending=True, with_next=True)
    tot = per.groupBy(*groups).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    run = run.join(F.broadcast(tot), groups) if groups else run.crossJoin(F.broadcast(tot))
    return run.withColumnRenamed("cum_pos", "tp").withColumnRenamed("cum_neg", "fp")


def roc_auc(scored: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """``(groups..., n, positives, roc_auc)``: exact trapezoid area, ties counting half; null with
    one class present."""
    groups = groups or []
    sc = score_counts(scored, groups)
    area = sc.groupBy(*groups).agg(
        F.sum(F.col("neg") * (F.col("tp") - F.col("pos") + F.col("pos") / 2.0)).alias("_a"),
        F.first("P").alias("P"), F.first("N").alias("N"))
    area = area.select(*groups, (F.col("P") + F.col("N")).cast("long").alias("n"),
                       F.col("P").cast("long").alias("positives"),
                       F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_a") / (F.col("P") * F.col("N")))
                       .cast("double").alias("roc_auc"))
    return area


def average_precision(scored: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """Step-sum average precision over distinct scores (null without positives)."""
    groups = groups or []
    sc = score_counts(scored, groups)
    ap = sc.groupBy(*groups).agg(
        F.sum(F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp"))).alias("_s"),
        F.first("P").alias("P"), F.first("N").alias("N"))
    return ap.select(*groups, (F.col("P") + F.col("N")).cast("long").alias("n"),
                     F.col("P").cast("long").alias("positives"),
                     F.when(F.col("P") > 0, F.col("_s") / F.col("P")).cast("double").alias("average_precision"))


def _number_points(df: DataFrame, order: str, descending: bool) -> DataFrame:
    """0-based position of each row in ``order`` (distinct values), without a global sort."""
    d = df.withColumn("_one", F.lit(1))
    d = running_totals(d, [], order, ["_one"], descending=descending)
    return d.withColumn("_pos", F.col("cum__one") - 1).drop("_one", "cum__one")


def roc_curve(scored: DataFrame) -> DataFrame:
    """ROC points at distinct thresholds (descending), thinned of collinear inner points, with
    ``(0, 0)`` first; empty unless both classes are present."""
    sc = score_counts(scored)
    # An inner point lies on the segment of its neighbours exactly when the next threshold adds
    # the same positives and negatives as this one; the first and last points are always kept.
    w_prev_exists = F.col("tp") - F.col("pos") + F.col("fp") - F.col("neg") > 0
    is_last = F.col("next_score").isNull()
    same = (F.col("next_pos") == F.col("pos")) & (F.col("next_neg") == F.col("neg"))
    kept = sc.where((F.col("P") > 0) & (F.col("N") > 0)).where(~(w_prev_exists & ~is_last & same))
    kept = _number_points(kept, "score", descending=True)
    pts = kept.select((F.col("_pos") + 1).cast("int").alias("point"), F.col("score").alias("threshold"),
                      (F.col("fp") / F.col("N")).alias("fpr"), (F.col("tp") / F.col("P")).alias("tpr"))
    tot = sc.groupBy().agg(F.first("P").alias("P"), F.first("N").alias("N")) \
        .where((F.col("P") > 0) & (F.col("N") > 0))
    origin = tot.select(F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(pts)


def pr_curve(scored: DataFrame) -> DataFrame:
    """Precision and recall at every distinct threshold (ascending), then recall 0, precision 1."""
    sc = score_counts(scored)
    sc = _number_points(sc, "score", descending=False)
    pts = sc.select(F.col("_pos").cast("int").alias("point"), F.col("score").alias("threshold"),
                    (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
                    F.when(F.col("P") > 0, F.col("tp") / F.col("P")).otherwise(F.lit(1.0)).alias("recall"))
    n = sc.groupBy().agg(F.count(F.lit(1)).alias("k"))
    last = n.select(F.col("k").cast("int").alias("point"), F.lit(None).cast("double").alias("threshold"),
                    F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return pts.unionByName(last)


_OPS = {">=": lambda a, b: a >= b, "<=": lambda a, b: a <= b, "<": lambda a, b: a < b,
        ">": lambda a, b: a > b, "==": lambda a, b: a == b}


def compare(op: Column, observed: Column, threshold: Column) -> Column:
    """``observed op threshold`` for an operator given as data."""
    expr = F.lit(None).cast("boolean")
    for sym, fn in _OPS.items():
        expr = F.when(op == sym, fn(observed, threshold)).otherwise(expr)
    return F.when(observed.isNull(), F.lit(None).cast("boolean")).otherwise(expr)


def gate(observed: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Join observed metrics ``(metric, observed)`` to threshold rows ``(metric, op, value,
    enforced)``; ``passed`` is true when every enforced row is met."""
    t = thresholds.dropDuplicates(["metric"])
    j = t.join(F.broadcast(observed), "metric", "left")
    j = j.select("metric", F.col("observed").cast("double"), "op", F.col("value").alias("threshold"), "enforced",
                 compare(F.col("op"), F.col("observed"), F.col("value")).alias("met"))
    verdict = j.agg(F.coalesce(F.min(F.when(F.col("enforced"), F.coalesce(F.col("met"), F.lit(False)).cast("int"))),
                               F.lit(1)).alias("_all"))
    return j.crossJoin(F.broadcast(verdict)).withColumn("passed", F.col("_all") == 1).drop("_all")
