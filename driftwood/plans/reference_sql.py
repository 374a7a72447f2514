"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state exactly.

Each constant computes what the job of the same purpose returns, over the tables registered as
views under their own names. The tests run both and compare. The single-node SQL only states the
expected result; the jobs compute the same results with distributed plans.
"""

from __future__ import annotations

MANY_NO_SCORE_SQL = """
SELECT id, "default", housing, loan,
       CAST([0, 3, 7, 21][1 + coalesce(CAST("default" = 'no' AS INT), 0) + coalesce(CAST(housing = 'no' AS INT), 0)
                         + coalesce(CAST(loan = 'no' AS INT), 0)] AS INT) AS many_no
FROM bank_train
"""

SUBSCRIPTION_RATE_BY_MANY_NO_SQL = """
WITH s AS (
  SELECT CAST([0, 3, 7, 21][1 + coalesce(CAST("default" = 'no' AS INT), 0) + coalesce(CAST(housing = 'no' AS INT), 0)
                           + coalesce(CAST(loan = 'no' AS INT), 0)] AS INT) AS many_no, y
  FROM bank_train WHERE y IS NOT NULL
)
SELECT many_no, y, count(*) AS count, count(*) / sum(count(*)) OVER (PARTITION BY many_no) AS share
FROM s GROUP BY many_no, y
"""

NUMERIC_DESCRIPTION_SQL = """
WITH long AS (
  SELECT c."column", CAST(c.value AS DOUBLE) AS value FROM bank_train,
  LATERAL (VALUES ('age', age), ('balance', balance), ('day', day), ('duration', duration),
                  ('campaign', campaign), ('pdays', pdays), ('previous', previous), ('y', y)) AS c("column", value)
)
SELECT "column", count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max, skewness(value) AS skewness, kurtosis(value) AS kurtosis
FROM long WHERE value IS NOT NULL GROUP BY "column"
"""

TOP_CATEGORIES_SQL = """
WITH long AS (
  SELECT c."column", c.value FROM bank_train,
  LATERAL (VALUES ('job', job), ('marital', marital), ('education', education), ('default', "default"),
                  ('housing', housing), ('loan', loan), ('contact', contact), ('day', CAST(day AS VARCHAR)),
                  ('month', month), ('poutcome', poutcome)) AS c("column", value)
), counts AS (
  SELECT "column", value, count(*) AS count FROM long WHERE value IS NOT NULL GROUP BY "column", value
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY "column" ORDER BY count DESC, value ASC) AS INT) AS rank FROM counts
)
SELECT "column", rank, value, count, 100.0 * count / (SELECT count(*) FROM bank_train) AS pct
FROM ranked WHERE rank <= 10
"""

JOB_EDUCATION_CROSSTAB_SQL = """
WITH rows AS (SELECT job, education FROM bank_train WHERE job IS NOT NULL AND education IS NOT NULL),
counts AS (SELECT job, education, count(*) AS count FROM rows GROUP BY job, education),
grid AS (SELECT a.job, b.education FROM (SELECT DISTINCT job FROM rows) a, (SELECT DISTINCT education FROM rows) b)
SELECT g.job, g.education, coalesce(c.count, 0) AS count,
       100.0 * coalesce(c.count, 0) / sum(coalesce(c.count, 0)) OVER (PARTITION BY g.job) AS row_pct
FROM grid g LEFT JOIN counts c USING (job, education)
"""

BOX_STATISTICS_SQL = """
WITH long AS (
  SELECT c.feature, y, CAST(c.value AS DOUBLE) AS value FROM bank_train,
  LATERAL (VALUES ('age', age), ('balance', balance), ('duration', duration), ('campaign', campaign),
                  ('pdays', pdays), ('previous', previous)) AS c(feature, value)
  WHERE y IS NOT NULL
), q AS (
  SELECT feature, y, count(value) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM long WHERE value IS NOT NULL GROUP BY feature, y
), w AS (
  SELECT q.feature, q.y, min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
         max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
  FROM long JOIN q USING (feature, y) WHERE value IS NOT NULL GROUP BY q.feature, q.y
)
SELECT q.feature, q.y, q.n, q1, median, q3, q3 - q1 AS iqr, lower_whisker, upper_whisker,
       (SELECT count(*) FROM long l WHERE l.feature = q.feature AND l.y = q.y AND l.value IS NOT NULL
          AND (l.value < w.lower_whisker OR l.value > w.upper_whisker)) AS n_outliers
FROM q JOIN w USING (feature, y)
"""

FEATURES_AS_TEXT_SQL = """
SELECT id, coalesce(CAST(age AS VARCHAR), 'missing') AS age, coalesce(job, 'missing') AS job,
       coalesce(marital, 'missing') AS marital, coalesce(education, 'missing') AS education,
       coalesce("default", 'missing') AS "default", coalesce(CAST(balance AS VARCHAR), 'missing') AS balance,
       coalesce(housing, 'missing') AS housing, coalesce(loan, 'missing') AS loan,
       coalesce(contact, 'missing') AS contact, coalesce(CAST(day AS VARCHAR), 'missing') AS day,
       coalesce(month, 'missing') AS month, coalesce(CAST(duration AS VARCHAR), 'missing') AS duration,
       coalesce(CAST(campaign AS VARCHAR), 'missing') AS campaign, coalesce(CAST(pdays AS VARCHAR), 'missing') AS pdays,
       coalesce(CAST(previous AS VARCHAR), 'missing') AS previous, coalesce(poutcome, 'missing') AS poutcome, y
FROM bank_train
"""

LABELS_SQL = """
SELECT id, y FROM bank_train
"""

TOP_JOB_ROWS_SQL = """
WITH top AS (
  SELECT job FROM bank_train WHERE job IS NOT NULL GROUP BY job ORDER BY count(*) DESC, job ASC LIMIT 6
)
SELECT * FROM bank_train WHERE job IN (SELECT job FROM top)
"""

JOINT_CODES_SQL = """
WITH long AS (
  SELECT c."column", coalesce(c.value, 'missing') AS value, 0 AS side FROM bank_train,
  LATERAL (VALUES ('job', job), ('marital', marital), ('education', education), ('default', "default"),
                  ('housing', housing), ('loan', loan), ('contact', contact), ('month', month),
                  ('poutcome', poutcome)) AS c("column", value)
  UNION ALL
  SELECT c."column", coalesce(c.value, 'missing') AS value, 1 AS side FROM monitoring_batches,
  LATERAL (VALUES ('job', job), ('marital', marital), ('education', education), ('default', "default"),
                  ('housing', housing), ('loan', loan), ('contact', contact), ('month', month),
                  ('poutcome', poutcome)) AS c("column", value)
), counts AS (
  SELECT "column", value, count(*) FILTER (WHERE side = 0) AS n_baseline, count(*) FILTER (WHERE side = 1) AS n_current
  FROM long GROUP BY "column", value
)
SELECT "column", value, CAST(row_number() OVER (PARTITION BY "column" ORDER BY value) - 1 AS INT) AS code,
       n_baseline, n_current
FROM counts
"""

_LATEST = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id, model_name ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM score_log WHERE score IS NOT NULL) WHERE rn = 1
)"""

_SCORED = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC) AS rn FROM monitoring_batches)
  WHERE rn = 1
), """ + _LATEST.strip() + """, scored AS (
  SELECT l.record_id, c.y AS label, l.score, l.prediction FROM latest l JOIN cur c USING (record_id)
  WHERE l.model_name = 'champion' AND c.y IS NOT NULL
)"""

LATEST_SCORES_SQL = "WITH " + _LATEST.strip() + """
SELECT score_id, record_id, model_name, model_version, score, prediction, scored_at FROM latest
"""

CHAMPION_CONFUSION_SQL = "WITH " + _SCORED.strip() + """, cells AS (
  SELECT * FROM (VALUES (1, 1), (0, 1), (0, 0), (1, 0)) AS t(actual, predicted)
)
SELECT CAST(c.actual AS BIGINT) AS actual, CAST(c.predicted AS BIGINT) AS predicted,
       (SELECT count(*) FROM scored s WHERE s.label = c.actual AND s.prediction = c.predicted) AS count
FROM cells c
"""

CHAMPION_ROC_AUC_SQL = "WITH " + _SCORED.strip() + """, per AS (
  SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM scored GROUP BY score
), run AS (
  SELECT *, sum(pos) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS above FROM per
)
SELECT CAST(sum(pos) + sum(neg) AS BIGINT) AS n, CAST(sum(pos) AS BIGINT) AS positives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(neg * (coalesce(above, 0) + pos / 2.0)) / (sum(pos) * sum(neg)) END AS roc_auc
FROM run
"""

CHAMPION_AVERAGE_PRECISION_SQL = "WITH " + _SCORED.strip() + """, per AS (
  SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM scored GROUP BY score
), run AS (
  SELECT *, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp FROM per
)
SELECT CAST(sum(pos) + sum(neg) AS BIGINT) AS n, CAST(sum(pos) AS BIGINT) AS positives,
       CASE WHEN sum(pos) > 0 THEN sum(pos * tp / (tp + fp)) / sum(pos) END AS average_precision
FROM run
"""

CHAMPION_WEIGHTED_PRF_SQL = "WITH " + _SCORED.strip() + """, c AS (
  SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp, count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn, count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
  FROM scored
), k AS (
  SELECT '0' AS class, CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p,
         CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r, tn + fp AS support FROM c
  UNION ALL
  SELECT '1', CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END,
         tp + fn FROM c
), f AS (
  SELECT class, p AS precision, r AS recall, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f1,
         CAST(support AS BIGINT) AS support FROM k
)
SELECT * FROM f
UNION ALL
SELECT 'weighted', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM f
"""

CATEGORY_JENSEN_SHANNON_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC) AS rn FROM monitoring_batches)
  WHERE rn = 1
), long AS (
  SELECT c."column", c.value, 0 AS side FROM bank_train,
  LATERAL (VALUES ('job', coalesce(job, 'missing')), ('marital', coalesce(marital, 'missing')),
                  ('education', coalesce(education, 'missing')), ('default', coalesce("default", 'missing')),
                  ('housing', coalesce(housing, 'missing')), ('loan', coalesce(loan, 'missing')),
                  ('contact', coalesce(contact, 'missing')), ('day', CAST(day AS VARCHAR)),
                  ('month', coalesce(month, 'missing')), ('poutcome', coalesce(poutcome, 'missing')),
                  ('y', CAST(y AS VARCHAR))) AS c("column", value)
  UNION ALL
  SELECT c."column", c.value, 1 AS side FROM cur,
  LATERAL (VALUES ('job', coalesce(job, 'missing')), ('marital', coalesce(marital, 'missing')),
                  ('education', coalesce(education, 'missing')), ('default', coalesce("default", 'missing')),
                  ('housing', coalesce(housing, 'missing')), ('loan', coalesce(loan, 'missing')),
                  ('contact', coalesce(contact, 'missing')), ('day', CAST(day AS VARCHAR)),
                  ('month', coalesce(month, 'missing')), ('poutcome', coalesce(poutcome, 'missing')),
                  ('y', CAST(y AS VARCHAR))) AS c("column", value)
), counts AS (
  SELECT "column", value, count(*) FILTER (WHERE side = 0) AS nb, count(*) FILTER (WHERE side = 1) AS nc
  FROM long WHERE value IS NOT NULL GROUP BY "column", value
), shares AS (
  SELECT "column", nb / sum(nb) OVER (PARTITION BY "column") AS p, nc / sum(nc) OVER (PARTITION BY "column") AS q FROM counts
)
SELECT "column", sqrt(greatest(sum(CASE WHEN p > 0 THEN p * ln(p / ((p + q) / 2)) ELSE 0 END
                             + CASE WHEN q > 0 THEN q * ln(q / ((p + q) / 2)) ELSE 0 END) / 2, 0)) AS score
FROM shares GROUP BY "column"
"""

CANARY_STABILITY_SQL = """
WITH rows AS (SELECT DISTINCT * FROM score_log WHERE record_id = 9000000000000000001),
modes AS (
  SELECT model_name, model_version, score, count(*) AS cnt,
         row_number() OVER (PARTITION BY model_name, model_version ORDER BY count(*) DESC, score ASC) AS rn
  FROM rows WHERE score IS NOT NULL GROUP BY model_name, model_version, score
)
SELECT r.model_name, r.model_version, count(*) AS n, count(*) FILTER (WHERE r.score IS NULL) AS failed,
       count(DISTINCT r.score) AS distinct_scores, min(r.score) AS min_score, max(r.score) AS max_score,
       any_value(m.score) AS modal_score,
       any_value(m.cnt) / (count(*) - count(*) FILTER (WHERE r.score IS NULL)) AS modal_share,
       min(r.scored_at) AS first_scored, max(r.scored_at) AS last_scored
FROM rows r LEFT JOIN (SELECT * FROM modes WHERE rn = 1) m USING (model_name, model_version)
GROUP BY r.model_name, r.model_version
"""

_CURRENT = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC) AS rn FROM monitoring_batches)
  WHERE rn = 1
)"""

NUMERIC_WASSERSTEIN_SQL = "WITH " + _CURRENT.strip() + """, long AS (
  SELECT c."column", CAST(c.value AS DOUBLE) AS value, 0 AS side FROM bank_train,
  LATERAL (VALUES ('age', age), ('balance', balance), ('duration', duration), ('campaign', campaign),
                  ('pdays', pdays), ('previous', previous)) AS c("column", value)
  UNION ALL
  SELECT c."column", CAST(c.value AS DOUBLE), 1 FROM cur,
  LATERAL (VALUES ('age', age), ('balance', balance), ('duration', duration), ('campaign', campaign),
                  ('pdays', pdays), ('previous', previous)) AS c("column", value)
), counts AS (
  SELECT "column", value, count(*) FILTER (WHERE side = 0) AS nb, count(*) FILTER (WHERE side = 1) AS nc
  FROM long WHERE value IS NOT NULL GROUP BY "column", value
), run AS (
  SELECT *, sum(nb) OVER w / sum(nb) OVER (PARTITION BY "column") AS fb,
         sum(nc) OVER w / sum(nc) OVER (PARTITION BY "column") AS fc,
         lead(value) OVER (PARTITION BY "column" ORDER BY value) - value AS step
  FROM counts WINDOW w AS (PARTITION BY "column" ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), sd AS (
  SELECT "column", stddev_pop(value) AS s FROM long WHERE side = 0 AND value IS NOT NULL GROUP BY "column"
)
SELECT r."column", sum(coalesce(abs(fb - fc) * step, 0)) / greatest(any_value(sd.s), 0.001) AS score
FROM run r JOIN sd USING ("column") GROUP BY r."column"
"""

DELIVERY_QUALITY_ALERTS_SQL = """
WITH s AS (
  SELECT count(*) AS rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM monitoring_batches)) AS distinct_rows,
         sum(CAST(age IS NULL AS INT) + CAST(job IS NULL AS INT) + CAST(marital IS NULL AS INT)
             + CAST(education IS NULL AS INT) + CAST("default" IS NULL AS INT) + CAST(balance IS NULL AS INT)
             + CAST(housing IS NULL AS INT) + CAST(loan IS NULL AS INT) + CAST(contact IS NULL AS INT)
             + CAST(day IS NULL AS INT) + CAST(month IS NULL AS INT) + CAST(duration IS NULL AS INT)
             + CAST(campaign IS NULL AS INT) + CAST(pdays IS NULL AS INT) + CAST(previous IS NULL AS INT)
             + CAST(poutcome IS NULL AS INT) + CAST(y IS NULL AS INT)) AS nulls
  FROM monitoring_batches
), m AS (
  SELECT 'missing_share' AS metric, nulls / (17.0 * rows) AS value FROM s
  UNION ALL SELECT 'duplicate_share', (rows - distinct_rows) / rows FROM s
), lim AS (
  SELECT DISTINCT ON (metric) metric, op, value AS threshold FROM gate_thresholds WHERE gate = 'data_quality'
)
SELECT m.metric, m.value, lim.threshold,
       coalesce(NOT CASE lim.op WHEN '>=' THEN m.value >= lim.threshold WHEN '<=' THEN m.value <= lim.threshold
                                 WHEN '<' THEN m.value < lim.threshold WHEN '>' THEN m.value > lim.threshold END,
                false) AS alert
FROM m LEFT JOIN lim USING (metric)
"""

LABEL_DELAY_SQL = """
WITH d AS (SELECT DISTINCT * FROM monitoring_batches),
per AS (
  SELECT record_id, min(event_time) AS event_time, min(received_at) AS first_received,
         min(received_at) FILTER (WHERE y IS NOT NULL) AS labelled_at
  FROM d GROUP BY record_id
)
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, count(*) AS records, count(labelled_at) AS labelled,
       count(*) FILTER (WHERE labelled_at = first_received) AS labelled_on_arrival,
       quantile_cont(epoch_us(labelled_at) - epoch_us(first_received), 0.5)
         FILTER (WHERE labelled_at > first_received) / 3.6e9 AS median_delay_hours
FROM per GROUP BY 1
"""

_AUC_BY = """
per AS (
  SELECT {g}, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM {src} GROUP BY {g}, score
), run AS (
  SELECT *, sum(pos) OVER (PARTITION BY {g} ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         AS above FROM per
), auc AS (
  SELECT {g}, CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                   THEN sum(neg * (coalesce(above, 0) + pos / 2.0)) / (sum(pos) * sum(neg)) END AS roc_auc,
         CAST(sum(pos) + sum(neg) AS BIGINT) AS n_scored
  FROM run GROUP BY {g}
)"""

LATE_ARRIVAL_SQL = """
WITH d AS (SELECT DISTINCT * FROM monitoring_batches),
firsts AS (SELECT d.* FROM d JOIN (SELECT record_id, min(received_at) AS f FROM d GROUP BY record_id) m
           ON d.record_id = m.record_id AND d.received_at = m.f),
r AS (SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, epoch_us(received_at) - epoch_us(event_time) AS us
      FROM firsts),
s AS (SELECT day, CAST(floor(us / 1e6) AS BIGINT) AS sec, count(*) AS cnt FROM r GROUP BY day, sec),
c AS (SELECT *, sum(cnt) OVER (PARTITION BY day ORDER BY sec) AS cum, sum(cnt) OVER (PARTITION BY day) AS n FROM s),
p AS (SELECT day, min(sec) AS p95 FROM c WHERE cum * 100 >= n * 95 GROUP BY day)
SELECT r.day, count(*) AS rows, count(*) FILTER (WHERE us <= 3600000000) AS on_time,
       count(*) FILTER (WHERE us > 3600000000 AND us <= 86400000000) AS late_hour_day,
       count(*) FILTER (WHERE us > 86400000000) AS late_day_plus,
       CAST(floor(max(us) / 1e6) AS BIGINT) AS max_delay_seconds, any_value(p.p95) AS p95_delay_seconds
FROM r JOIN p USING (day) GROUP BY r.day
"""

CHAMPION_VERSIONS_SQL = "WITH " + _CURRENT.strip() + """, lines AS (
  SELECT DISTINCT * FROM score_log
  WHERE model_name = 'champion' AND score IS NOT NULL AND record_id <> 9000000000000000001
), lab AS (
  SELECT l.model_version, l.score, c.y AS label FROM lines l JOIN cur c USING (record_id) WHERE c.y IS NOT NULL
), """ + _AUC_BY.format(g="model_version", src="lab").strip() + """
SELECT l.model_version, count(*) AS n_scores, count(DISTINCT record_id) AS n_records, avg(score) AS mean_score,
       avg(CAST(prediction = 1 AS DOUBLE)) AS positive_rate, coalesce(any_value(a.n_scored), 0) AS n_labelled,
       any_value(a.roc_auc) AS roc_auc
FROM lines l LEFT JOIN auc a USING (model_version) GROUP BY l.model_version
"""

DAILY_CHAMPION_SQL = "WITH " + _SCORED.replace(
    "SELECT l.record_id, c.y AS label, l.score, l.prediction FROM latest l",
    "SELECT l.record_id, CAST(timezone('UTC', c.event_time) AS DATE) AS day, c.y AS label, l.score, l.prediction "
    "FROM latest l").strip() + """, """ + _AUC_BY.format(g="day", src="scored").strip() + """, c AS (
  SELECT day, count(*) AS n, count(*) FILTER (WHERE label = 1) AS positives,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp, count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn, count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
  FROM scored GROUP BY day
), k AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
         CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0
  FROM c
), f AS (
  SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1,
         CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0 FROM k
)
SELECT f.day, n, positives, tp, fp, tn, fn, (tp + tn) / n AS accuracy,
       (p0 * (tn + fp) + p1 * (tp + fn)) / n AS precision_weighted,
       (r0 * (tn + fp) + r1 * (tp + fn)) / n AS recall_weighted,
       (f0 * (tn + fp) + f1 * (tp + fn)) / n AS f1_weighted, a.roc_auc
FROM f LEFT JOIN auc a USING (day)
"""

AGE_BOX_BY_TOP_JOB_SQL = """
WITH top AS (
  SELECT job FROM bank_train WHERE job IS NOT NULL GROUP BY job ORDER BY count(*) DESC, job ASC LIMIT 6
), rows AS (
  SELECT job, y, CAST(age AS DOUBLE) AS value FROM bank_train
  WHERE job IN (SELECT job FROM top) AND y IS NOT NULL AND age IS NOT NULL
), q AS (
  SELECT job, y, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3 FROM rows GROUP BY job, y
), w AS (
  SELECT q.job, q.y, min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
         max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
  FROM rows JOIN q USING (job, y) GROUP BY q.job, q.y
)
SELECT q.job, q.y, q.n, q1, median, q3, q3 - q1 AS iqr, lower_whisker, upper_whisker,
       (SELECT count(*) FROM rows r WHERE r.job = q.job AND r.y = q.y
          AND (r.value < w.lower_whisker OR r.value > w.upper_whisker)) AS n_outliers
FROM q JOIN w USING (job, y)
"""

CLASS_DENSITY_SQL = """
WITH long AS (
  SELECT c.feature, y, CAST(c.value AS DOUBLE) AS value FROM bank_train,
  LATERAL (VALUES ('age', age), ('balance', balance), ('duration', duration), ('campaign', campaign),
                  ('pdays', pdays), ('previous', previous)) AS c(feature, value)
  WHERE y IS NOT NULL AND c.value IS NOT NULL
), rng AS (SELECT feature, min(value) AS lo, max(value) AS hi FROM long GROUP BY feature),
grid AS (
  SELECT feature, CAST(p.point AS INT) AS point, lo + p.point * (hi - lo) / 199 AS x
  FROM rng, range(200) AS p(point)
), bw AS (
  SELECT feature, y, count(*) AS n,
         CASE WHEN stddev_samp(value) > 0 THEN stddev_samp(value) * pow(count(*), -0.2) END AS h
  FROM long GROUP BY feature, y
), vc AS (SELECT feature, y, value, count(*) AS cnt FROM long GROUP BY feature, y, value)
SELECT g.feature, b.y, g.point, g.x,
       sum(vc.cnt * exp(-0.5 * pow((g.x - vc.value) / b.h, 2))) / (b.n * b.h * sqrt(2 * pi())) AS density
FROM grid g JOIN bw b USING (feature) JOIN vc ON vc.feature = g.feature AND vc.y = b.y
GROUP BY g.feature, b.y, g.point, g.x, b.n, b.h
"""

CHAMPION_CHALLENGER_SQL = "WITH " + _CURRENT.strip() + """, """ + _LATEST.strip() + """, both_models AS (
  SELECT record_id FROM latest GROUP BY record_id HAVING count(DISTINCT model_name) = 2
), scored AS (
  SELECT l.model_name, l.score, l.prediction, c.y AS label FROM latest l JOIN both_models USING (record_id)
  JOIN cur c USING (record_id) WHERE c.y IS NOT NULL
), """ + _AUC_BY.format(g="model_name", src="scored").strip() + """, m AS (
  SELECT s.model_name, count(*) AS n, count(*) FILTER (WHERE label = 1) AS positives,
         avg(CAST(prediction = label AS DOUBLE)) AS accuracy, any_value(a.roc_auc) AS roc_auc
  FROM scored s JOIN auc a USING (model_name) GROUP BY s.model_name
), champ AS (SELECT roc_auc AS ca, accuracy AS cc FROM m WHERE model_name = 'champion'),
lim AS (
  SELECT max(value) FILTER (WHERE metric = 'roc_auc_gain') AS ga, max(value) FILTER (WHERE metric = 'accuracy_gain') AS gc
  FROM gate_thresholds WHERE gate = 'challenger_promotion'
)
SELECT model_name, n, positives, roc_auc, accuracy,
       CASE WHEN model_name = 'champion' THEN 0.0 ELSE roc_auc - ca END AS roc_auc_gain,
       CASE WHEN model_name = 'champion' THEN 0.0 ELSE accuracy - cc END AS accuracy_gain,
       CASE WHEN model_name = 'champion' THEN false
            ELSE coalesce(roc_auc - ca >= ga AND accuracy - cc >= gc, false) END AS promote
FROM m, champ, lim
"""

COLUMN_QUALITY_SQL = "WITH " + _CURRENT.strip() + """, sides AS (
  SELECT 'baseline' AS side, age, job, marital, education, "default", balance, housing, loan, contact, day, month,
         duration, campaign, pdays, previous, poutcome, y FROM bank_train
  UNION ALL
  SELECT 'current', age, job, marital, education, "default", balance, housing, loan, contact, day, month,
         duration, campaign, pdays, previous, poutcome, y FROM cur
), num AS (
  SELECT side, c."column", CAST(c.value AS DOUBLE) AS value FROM sides,
  LATERAL (VALUES ('age', age), ('balance', balance), ('duration', duration), ('campaign', campaign),
                  ('pdays', pdays), ('previous', previous)) AS c("column", value)
), cat AS (
  SELECT side, c."column", c.value FROM sides,
  LATERAL (VALUES ('job', job), ('marital', marital), ('education', education), ('default', "default"),
                  ('housing', housing), ('loan', loan), ('contact', contact), ('day', CAST(day AS VARCHAR)),
                  ('month', month), ('poutcome', poutcome), ('y', CAST(y AS VARCHAR))) AS c("column", value)
), top AS (
  SELECT side, "column", value, cnt, row_number() OVER (PARTITION BY side, "column" ORDER BY cnt DESC, value) AS rn,
         count(*) OVER (PARTITION BY side, "column") AS nd
  FROM (SELECT side, "column", value, count(*) AS cnt FROM cat WHERE value IS NOT NULL GROUP BY ALL)
)
SELECT side, "column", 'numerical' AS kind, count(value) AS count, count(*) - count(value) AS missing,
       min(value) AS min, max(value) AS max, avg(value) AS mean, stddev_samp(value) AS std,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       CAST(NULL AS BIGINT) AS n_distinct, CAST(NULL AS VARCHAR) AS top_value, CAST(NULL AS BIGINT) AS top_count
FROM num GROUP BY side, "column"
UNION ALL
SELECT c.side, c."column", 'categorical', count(c.value), count(*) - count(c.value), NULL, NULL, NULL, NULL, NULL, NULL,
       NULL, coalesce(any_value(t.nd), 0), any_value(t.value), any_value(t.cnt)
FROM cat c LEFT JOIN (SELECT * FROM top WHERE rn = 1) t USING (side, "column") GROUP BY c.side, c."column"
"""

_DRIFT_VALUES = _CURRENT.strip() + """, long AS (
  SELECT c."column", c.kind, c.vnum, c.vstr, 0 AS side FROM bank_train,
  LATERAL (VALUES ('age', 'numerical', CAST(age AS DOUBLE), NULL), ('balance', 'numerical', balance, NULL),
                  ('duration', 'numerical', duration, NULL), ('campaign', 'numerical', campaign, NULL),
                  ('pdays', 'numerical', pdays, NULL), ('previous', 'numerical', previous, NULL),
                  ('job', 'categorical', NULL, coalesce(job, 'missing')),
                  ('marital', 'categorical', NULL, coalesce(marital, 'missing')),
                  ('education', 'categorical', NULL, coalesce(education, 'missing')),
                  ('default', 'categorical', NULL, coalesce("default", 'missing')),
                  ('housing', 'categorical', NULL, coalesce(housing, 'missing')),
                  ('loan', 'categorical', NULL, coalesce(loan, 'missing')),
                  ('contact', 'categorical', NULL, coalesce(contact, 'missing')),
                  ('day', 'categorical', day, NULL), ('month', 'categorical', NULL, coalesce(month, 'missing')),
                  ('poutcome', 'categorical', NULL, coalesce(poutcome, 'missing')),
                  ('y', 'categorical', y, NULL)) AS c("column", kind, vnum, vstr)
  UNION ALL
  SELECT c."column", c.kind, c.vnum, c.vstr, 1 FROM cur,
  LATERAL (VALUES ('age', 'numerical', CAST(age AS DOUBLE), NULL), ('balance', 'numerical', balance, NULL),
                  ('duration', 'numerical', duration, NULL), ('campaign', 'numerical', campaign, NULL),
                  ('pdays', 'numerical', pdays, NULL), ('previous', 'numerical', previous, NULL),
                  ('job', 'categorical', NULL, coalesce(job, 'missing')),
                  ('marital', 'categorical', NULL, coalesce(marital, 'missing')),
                  ('education', 'categorical', NULL, coalesce(education, 'missing')),
                  ('default', 'categorical', NULL, coalesce("default", 'missing')),
                  ('housing', 'categorical', NULL, coalesce(housing, 'missing')),
                  ('loan', 'categorical', NULL, coalesce(loan, 'missing')),
                  ('contact', 'categorical', NULL, coalesce(contact, 'missing')),
                  ('day', 'categorical', day, NULL), ('month', 'categorical', NULL, coalesce(month, 'missing')),
                  ('poutcome', 'categorical', NULL, coalesce(poutcome, 'missing')),
                  ('y', 'categorical', y, NULL)) AS c("column", kind, vnum, vstr)
), counts AS (
  SELECT "column", kind, vnum, vstr, count(*) FILTER (WHERE side = 0) AS nb, count(*) FILTER (WHERE side = 1) AS nc
  FROM long WHERE vnum IS NOT NULL OR vstr IS NOT NULL GROUP BY ALL
), shares AS (
  SELECT *, nb / sum(nb) OVER (PARTITION BY "column") AS p, nc / sum(nc) OVER (PARTITION BY "column") AS q
  FROM counts
), js AS (
  SELECT "column", sqrt(greatest(sum(CASE WHEN p > 0 THEN p * ln(p / ((p + q) / 2)) ELSE 0 END
                                     + CASE WHEN q > 0 THEN q * ln(q / ((p + q) / 2)) ELSE 0 END) / 2, 0)) AS score
  FROM shares GROUP BY "column"
), run AS (
  SELECT "column", sum(nb) OVER w / sum(nb) OVER (PARTITION BY "column") AS fb,
         sum(nc) OVER w / sum(nc) OVER (PARTITION BY "column") AS fc,
         lead(vnum) OVER (PARTITION BY "column" ORDER BY vnum) - vnum AS step
  FROM counts WHERE kind = 'numerical'
  WINDOW w AS (PARTITION BY "column" ORDER BY vnum ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), sd AS (
  SELECT "column", stddev_pop(vnum) AS s FROM long WHERE side = 0 AND kind = 'numerical' AND vnum IS NOT NULL
  GROUP BY "column"
), ws AS (
  SELECT r."column", sum(coalesce(abs(fb - fc) * step, 0)) / greatest(any_value(sd.s), 0.001) AS score
  FROM run r JOIN sd USING ("column") GROUP BY r."column"
), rep AS (
  SELECT c."column", c.kind, count(*) AS n_distinct,
         CASE WHEN c.kind = 'numerical' AND count(*) > 5 THEN 'wasserstein' ELSE 'jensen_shannon' END AS method
  FROM counts c GROUP BY c."column", c.kind
), scored AS (
  SELECT rep.*, CASE WHEN method = 'wasserstein' THEN ws.score ELSE js.score END AS score, 0.1 AS threshold
  FROM rep LEFT JOIN ws USING ("column") LEFT JOIN js USING ("column")
), flagged AS (
  SELECT *, coalesce(score >= threshold, false) AS drifted FROM scored
)"""

DATA_DRIFT_REPORT_SQL = "WITH " + _DRIFT_VALUES + """
SELECT "column", kind, n_distinct, method, score, threshold, drifted,
       CAST(sum(CAST(drifted AS INT)) OVER () AS INT) AS n_drifted_columns,
       sum(CAST(drifted AS INT)) OVER () / 17.0 AS share_drifted_columns
FROM flagged
"""

DRIFT_TESTS_SQL = "WITH " + _DRIFT_VALUES + """
SELECT 'column_drift' AS test, "column", NOT drifted AS passed FROM flagged
UNION ALL
SELECT 'dataset_drift', NULL, sum(CAST(drifted AS INT)) / 17.0 < 0.5 FROM flagged
"""

TARGET_DRIFT_SQL = "WITH " + _DRIFT_VALUES + """
SELECT "column", n_distinct, method, score, threshold, drifted FROM flagged WHERE "column" = 'y'
"""

_Q_INT = ["age", "balance", "duration", "campaign", "pdays", "previous", "day", "y"]
_Q_TEXT = ["job", "marital", "education", "default", "housing", "loan", "contact", "month", "poutcome"]
_Q_ALL = ["age", "job", "marital", "education", "default", "balance", "housing", "loan", "contact", "day", "month",
          "duration", "campaign", "pdays", "previous", "poutcome", "y"]
_Q_PAIRS = [(a, b) for group in (_Q_INT, _Q_TEXT) for i, a in enumerate(group) for b in group[i + 1:]]


def _q(c: str) -> str:
    return f'"{c}"'


def _dataset_quality_side(side: str, source: str) -> str:
    cols = ", ".join(_q(c) for c in _Q_ALL)
    nulls = " + ".join(f"CAST({_q(c)} IS NULL AS INT)" for c in _Q_ALL)
    allnull = " AND ".join(f"{_q(c)} IS NULL" for c in _Q_ALL)
    colnull = ", ".join(f"count(*) FILTER (WHERE {_q(c)} IS NULL) AS n_{c}" for c in _Q_ALL)
    empty = " + ".join(f"CAST(n_{c} = rows AND rows > 0 AS INT)" for c in _Q_ALL)
    pair_eq = ", ".join(f"count(*) FILTER (WHERE {_q(a)} IS NOT DISTINCT FROM {_q(b)}) AS e_{a}_{b}"
                        for a, b in _Q_PAIRS)
    dup = " + ".join(f"CAST(e_{a}_{b} = rows AS INT)" for a, b in _Q_PAIRS)
    almost_dup = " + ".join(f"CAST(e_{a}_{b} >= 0.95 * rows AS INT)" for a, b in _Q_PAIRS)
    unpivot = ", ".join(f"('{c}', CAST({_q(c)} AS VARCHAR))" for c in _Q_ALL)
    return f"""
  SELECT '{side}' AS side, CAST(rows AS BIGINT) AS rows, 6 AS n_numerical, 11 AS n_categorical,
         CAST(cells AS BIGINT) AS missing_cells, CAST(rows - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {source})) AS BIGINT)
           AS duplicate_rows, CAST(empty_rows AS BIGINT) AS empty_rows, CAST({empty} AS INT) AS empty_columns,
         CAST((SELECT count(*) FROM vc_{side} WHERE nv = 1) AS INT) AS constant_columns,
         CAST((SELECT count(*) FROM vc_{side} WHERE top >= 0.95 * rows) AS INT) AS almost_constant_columns,
         CAST({dup} AS INT) AS duplicated_columns, CAST({almost_dup} AS INT) AS almost_duplicated_columns
  FROM (SELECT count(*) AS rows, sum({nulls}) AS cells, count(*) FILTER (WHERE {allnull}) AS empty_rows,
               {colnull}, {pair_eq} FROM {source})
""", f"""vc_{side} AS (
  SELECT c, count(*) AS nv, max(n) AS top FROM (
    SELECT u.c, u.v, count(*) AS n FROM {source}, LATERAL (VALUES {unpivot}) AS u(c, v) GROUP BY u.c, u.v)
  GROUP BY c
)"""


_BASE_SIDE, _BASE_VC = _dataset_quality_side("baseline", "bank_train")
_CUR_SIDE, _CUR_VC = _dataset_quality_side("current", "cur")

DATASET_QUALITY_SQL = "WITH " + _CURRENT.strip() + ", " + _BASE_VC + ", " + _CUR_VC + "\n" + _BASE_SIDE + \
    "  UNION ALL" + _CUR_SIDE

CLASS_HISTOGRAM_SQL = """
WITH long AS (
  SELECT c.feature, y, CAST(c.value AS DOUBLE) AS value FROM bank_train,
  LATERAL (VALUES ('age', age), ('balance', balance), ('duration', duration), ('campaign', campaign),
                  ('pdays', pdays), ('previous', previous)) AS c(feature, value)
  WHERE y IS NOT NULL AND c.value IS NOT NULL
), st AS (
  SELECT feature, min(value) AS lo, max(value) AS hi, count(*) AS n,
         quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr FROM long GROUP BY feature
), w AS (
  SELECT *, (hi - lo) / (log2(n) + 1) AS sturges, 2 * iqr * pow(n, -1.0 / 3) AS fd FROM st
), b AS (
  SELECT feature, lo, hi,
         CAST(CASE WHEN hi > lo THEN greatest(ceil((hi - lo) / CASE WHEN iqr > 0 THEN least(sturges, fd) ELSE sturges END), 1)
                   ELSE 1 END AS INT) AS bins
  FROM w
), e AS (SELECT *, (hi - lo) / bins AS step FROM b),
raw AS (
  SELECT l.feature, l.y, l.value, e.lo, e.hi, e.bins, e.step,
         CASE WHEN e.step = 0 THEN 0 ELSE least(CAST(floor((l.value - e.lo) / e.step) AS INT), e.bins - 1) END AS r
  FROM long l JOIN e USING (feature)
), fix1 AS (
  SELECT *, CASE WHEN value < (CASE WHEN r >= bins THEN hi ELSE lo + r * step END) THEN r - 1 ELSE r END AS r1 FROM raw
), fix2 AS (
  SELECT feature, y, CASE WHEN value >= (CASE WHEN r1 + 1 >= bins THEN hi ELSE lo + (r1 + 1) * step END)
                               AND r1 <> bins - 1 THEN r1 + 1 ELSE r1 END AS bin FROM fix1
), counts AS (SELECT feature, y, bin, count(*) AS cnt FROM fix2 GROUP BY ALL),
classes AS (SELECT DISTINCT y FROM long),
grid AS (SELECT e.feature, CAST(g.bin AS INT) AS bin, e.lo, e.hi, e.bins, e.step, c.y
         FROM e, LATERAL range(e.bins) AS g(bin), classes c)
SELECT g.feature, g.bin, CASE WHEN g.bin >= g.bins THEN g.hi ELSE g.lo + g.bin * g.step END AS bin_start,
       CASE WHEN g.bin + 1 >= g.bins THEN g.hi ELSE g.lo + (g.bin + 1) * g.step END AS bin_end, g.y,
       coalesce(c.cnt, 0) AS count
FROM grid g LEFT JOIN counts c ON c.feature = g.feature AND c.y = g.y AND c.bin = g.bin
"""

CHAMPION_PR_CURVE_SQL = "WITH " + _SCORED.strip() + """, per AS (
  SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM scored GROUP BY score
), run AS (
  SELECT *, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp,
         sum(pos) OVER () AS p_all, CAST(row_number() OVER (ORDER BY score) - 1 AS INT) AS point FROM per
)
SELECT point, score AS threshold, tp / (tp + fp) AS precision, CASE WHEN p_all > 0 THEN tp / p_all ELSE 1.0 END AS recall
FROM run
UNION ALL
SELECT CAST(count(*) AS INT), NULL, 1.0, 0.0 FROM per
"""

CHAMPION_ROC_CURVE_SQL = "WITH " + _SCORED.strip() + """, per AS (
  SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM scored GROUP BY score
), run AS (
  SELECT *, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp,
         sum(pos) OVER () AS p_all, sum(neg) OVER () AS n_all,
         lead(pos) OVER (ORDER BY score DESC) AS next_pos, lead(neg) OVER (ORDER BY score DESC) AS next_neg,
         row_number() OVER (ORDER BY score DESC) AS i, count(*) OVER () AS m
  FROM per
), kept AS (
  SELECT * FROM run
  WHERE p_all > 0 AND n_all > 0 AND (i = 1 OR i = m OR NOT (next_pos = pos AND next_neg = neg))
)
SELECT 0 AS point, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM kept HAVING count(*) > 0
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY score DESC) AS INT), score, fp / n_all, tp / p_all FROM kept
"""

CURRENT_RECORDS_SQL = "WITH " + _CURRENT.strip() + """
SELECT * FROM cur
"""

BATCH_QUALITY_SQL = """
WITH firsts AS (SELECT record_id, min(received_at) AS f FROM monitoring_batches GROUP BY record_id),
d AS (SELECT m.*, f.f FROM monitoring_batches m JOIN firsts f USING (record_id))
SELECT batch_id, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM monitoring_batches x WHERE x.batch_id = d.batch_id))
         AS duplicate_rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) > 3600000000) AS late_rows,
       count(*) FILTER (WHERE y IS NOT NULL AND f < received_at) AS label_updates,
       sum(CAST(age IS NULL AS INT) + CAST(job IS NULL AS INT) + CAST(marital IS NULL AS INT)
           + CAST(education IS NULL AS INT) + CAST("default" IS NULL AS INT) + CAST(balance IS NULL AS INT)
           + CAST(housing IS NULL AS INT) + CAST(loan IS NULL AS INT) + CAST(contact IS NULL AS INT)
           + CAST(day IS NULL AS INT) + CAST(month IS NULL AS INT) + CAST(duration IS NULL AS INT)
           + CAST(campaign IS NULL AS INT) + CAST(pdays IS NULL AS INT) + CAST(previous IS NULL AS INT)
           + CAST(poutcome IS NULL AS INT) + CAST(y IS NULL AS INT)) AS missing_cells,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM d GROUP BY batch_id
"""

_BASELINE = """
base AS (
  SELECT * FROM (SELECT DISTINCT * FROM bank_train)
  WHERE id IN (SELECT id FROM (SELECT DISTINCT * FROM bank_train) GROUP BY id HAVING count(*) = 1)
)"""

BALANCE_SHIFT_SQL = "WITH " + _BASELINE.strip() + """
SELECT id, age, job, marital, education, "default",
       balance + 0.2 * (SELECT avg(CAST(balance AS DOUBLE)) FROM base) AS balance,
       housing, loan, contact, day, month, duration, campaign, pdays, previous, poutcome, y
FROM base
"""

CAMPAIGN_STRETCH_SQL = "WITH " + _BASELINE.strip() + """, m AS (SELECT avg(CAST(campaign AS DOUBLE)) AS m FROM base)
SELECT id, age, job, marital, education, "default", balance, housing, loan, contact, day, month, duration,
       (campaign - m.m) * 1.5 + m.m AS campaign, pdays, previous, poutcome, y
FROM base, m
"""

LABEL_SHIFT_BY_BALANCE_SQL = "WITH " + _BASELINE.strip() + """, med AS (SELECT median(CAST(balance AS DOUBLE)) AS med FROM base)
SELECT id, age, job, marital, education, "default", balance, housing, loan, contact, day, month, duration,
       campaign, pdays, previous, poutcome,
       CASE WHEN balance > med.med THEN y * 1.3 ELSE CAST(y AS DOUBLE) END AS y
FROM base, med
"""

CHAMPION_GATE_SQL = "WITH " + _SCORED.strip() + """, per AS (
  SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM scored GROUP BY score
), run AS (
  SELECT *, sum(pos) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS above FROM per
), obs AS (
  SELECT 'roc_auc' AS metric, (SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                                           THEN sum(neg * (coalesce(above, 0) + pos / 2.0)) / (sum(pos) * sum(neg)) END
                               FROM run) AS observed
  UNION ALL SELECT 'accuracy', (SELECT avg(CAST(prediction = label AS DOUBLE)) FROM scored)
), g AS (
  SELECT DISTINCT ON (metric) metric, op, value AS threshold, enforced FROM gate_thresholds
  WHERE gate = 'model_promotion'
), j AS (
  SELECT g.metric, obs.observed, g.op, g.threshold, g.enforced,
         CASE WHEN obs.observed IS NULL THEN NULL
              WHEN g.op = '>=' THEN obs.observed >= g.threshold WHEN g.op = '<=' THEN obs.observed <= g.threshold
              WHEN g.op = '<' THEN obs.observed < g.threshold WHEN g.op = '>' THEN obs.observed > g.threshold END AS met
  FROM g LEFT JOIN obs USING (metric)
)
SELECT *, (SELECT coalesce(bool_and(coalesce(met, false)) FILTER (WHERE enforced), true) FROM j) AS passed FROM j
"""

HEAVY_HITTERS_SQL = """
SELECT 'score_log' AS tbl, 'record_id' AS "column", CAST(record_id AS VARCHAR) AS value, count(*) AS est_count
FROM score_log GROUP BY record_id HAVING count(*) > 0.01 * (SELECT count(*) FROM score_log)
UNION ALL
SELECT 'monitoring_batches', 'job', job, count(*) FROM monitoring_batches GROUP BY job
HAVING count(*) > 0.01 * (SELECT count(*) FROM monitoring_batches)
UNION ALL
SELECT 'monitoring_batches', 'batch_id', batch_id, count(*) FROM monitoring_batches GROUP BY batch_id
HAVING count(*) > 0.01 * (SELECT count(*) FROM monitoring_batches)
"""

def _u(seed: int, salt: str, key: str = "id") -> str:
    """Keyed uniform in (0, 1) from the first 13 hex digits of ``md5('seed:salt:key')``."""
    return f"((('0x' || substr(md5('{seed}:{salt}:' || CAST({key} AS VARCHAR)), 1, 13))::BIGINT + 0.5) / 4503599627370496.0)"


_CLEAN = """
clean AS (
  SELECT * FROM (SELECT DISTINCT * FROM bank_train WHERE y IS NOT NULL)
  WHERE id IN (SELECT id FROM (SELECT DISTINCT * FROM bank_train WHERE y IS NOT NULL) GROUP BY id HAVING count(*) = 1)
)"""

_STRATIFIED = _CLEAN.strip() + """, sizes AS (SELECT y, count(*) AS nc FROM clean GROUP BY y),
tot AS (SELECT sum(nc) AS n, sum(nc) - (sum(nc) + 4) // 5 AS n_train FROM sizes),
q0 AS (SELECT s.y, (t.n_train * s.nc) // t.n AS base, (t.n_train * s.nc) % t.n AS rem, t.n_train FROM sizes s, tot t),
q AS (
  SELECT y, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, y) <= n_train - sum(base) OVER () THEN 1 ELSE 0 END
         AS quota FROM q0
), ranked AS (
  SELECT c.*, row_number() OVER (PARTITION BY c.y ORDER BY """ + _u(42, "split") + """, c.id) AS rk, q.quota
  FROM clean c JOIN q USING (y)
), split AS (SELECT *, CASE WHEN rk <= quota THEN 'train' ELSE 'test' END AS split FROM ranked)"""

STRATIFIED_SPLIT_SQL = "WITH " + _STRATIFIED + """
SELECT id, y, split FROM split
"""

PREPARED_SPLITS_SQL = "WITH " + _STRATIFIED + """
SELECT id, y,
       CAST([0, 3, 7, 21][1 + coalesce(CAST("default" = 'no' AS INT), 0) + coalesce(CAST(housing = 'no' AS INT), 0)
                         + coalesce(CAST(loan = 'no' AS INT), 0)] AS INT) AS many_no, split
FROM split
"""

RANDOM_SPLIT_SQL = """
WITH t AS (SELECT DISTINCT * FROM bank_test),
r AS (SELECT id, row_number() OVER (ORDER BY """ + _u(42, "split") + """, id) AS rk FROM t)
SELECT id, CASE WHEN rk <= ((SELECT count(*) FROM t) + 4) // 5 THEN 'test' ELSE 'train' END AS split FROM r
"""

EXACT_SAMPLE_SQL = """
WITH t AS (SELECT DISTINCT * FROM bank_test)
SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (ORDER BY """ + _u(42, "sample") + """, id) AS rk FROM t)
WHERE rk <= 20000
"""

STRATIFIED_FOLDS_SQL = "WITH " + _CLEAN.strip() + """
SELECT id, y, CAST((row_number() OVER (ORDER BY y, """ + _u(0, "fold") + """, id) - 1) % 2 AS INT) AS fold FROM clean
"""

_MANY_NO = """CAST([0, 3, 7, 21][1 + coalesce(CAST("default" = 'no' AS INT), 0) + coalesce(CAST(housing = 'no' AS INT), 0)
                         + coalesce(CAST(loan = 'no' AS INT), 0)] AS INT)"""
_FEATURES_SQL = ('age, job, marital, education, "default", balance, housing, loan, contact, day, month, duration, '
                 'campaign, pdays, previous, poutcome')

SPLITS_ROUNDTRIP_SQL = "WITH " + _STRATIFIED + """
SELECT id, split, """ + _FEATURES_SQL + ", " + _MANY_NO + """ AS many_no, y FROM split
"""

TRAIN_ROWS_WITH_LABELS_SQL = "WITH " + _STRATIFIED + """
SELECT id, """ + _FEATURES_SQL + ", " + _MANY_NO + """ AS many_no, y FROM split WHERE split = 'train'
"""

BASELINE_SNAPSHOT_SQL = "WITH " + _STRATIFIED + """
SELECT id, """ + _FEATURES_SQL + ", y, " + _MANY_NO + """ AS many_no FROM split WHERE split = 'train'
"""

MONITORING_BATCH_SQL = "WITH " + _BASELINE.strip() + """
SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (ORDER BY """ + _u(42, "batch") + """, id) AS rk FROM base)
WHERE rk <= 500
"""

_TE_FEATURES = ["age", "job", "marital", "education", "default", "balance", "housing", "loan", "contact", "day",
                "month", "duration", "campaign", "pdays", "previous", "poutcome"]


def _target_encoding_sql() -> str:
    text = ", ".join(f"coalesce(CAST({_q(f)} AS VARCHAR), 'missing') AS {_q(f)}" for f in _TE_FEATURES)
    stacked = ", ".join(f"('{f}', {_q(f)})" for f in _TE_FEATURES)
    enc = ",\n       ".join(
        f"(coalesce(t_{i}.pos, 0) - coalesce(o_{i}.pos, 0) + p.prior) / (coalesce(t_{i}.cnt, 0) - coalesce(o_{i}.cnt, 0) + 1.0)"
        f" AS {_q(f)}" for i, f in enumerate(_TE_FEATURES))
    joins = "\n".join(
        f"LEFT JOIN te_tot t_{i} ON t_{i}.feature = '{f}' AND t_{i}.value = r.{_q(f)}\n"
        f"LEFT JOIN st o_{i} ON o_{i}.feature = '{f}' AND o_{i}.value = r.{_q(f)} AND o_{i}.fold = r.fold"
        for i, f in enumerate(_TE_FEATURES))
    return "WITH " + _STRATIFIED + f""", rows AS (
  SELECT id, split, y, {text} FROM split
), folded AS (
  SELECT r.*, CASE WHEN split = 'train' THEN CAST((row_number() OVER (PARTITION BY split ORDER BY y, """ + \
        _u(0, "fold") + f""", id) - 1) % 2 AS INT) END AS fold FROM rows r
), st AS (
  SELECT s.feature, s.value, fold, sum(y) AS pos, count(*) AS cnt
  FROM folded, LATERAL (VALUES {stacked}) AS s(feature, value) WHERE split = 'train' GROUP BY ALL
), te_tot AS (SELECT feature, value, sum(pos) AS pos, sum(cnt) AS cnt FROM st GROUP BY ALL),
te_p AS (SELECT avg(CAST(y AS DOUBLE)) AS prior FROM folded WHERE split = 'train'),
r AS (SELECT * FROM folded)
SELECT r.id, r.split, r.fold,
       {enc}
FROM r CROSS JOIN te_p p
{joins}
"""


TARGET_ENCODING_SQL = _target_encoding_sql()

_ALL_COLUMNS = ('id, age, job, marital, education, "default", balance, housing, loan, contact, day, month, duration, '
                'campaign, pdays, previous, poutcome, y')


def _picked_rows(salt: str, share: float) -> str:
    return f"""picked AS (
  SELECT id FROM (SELECT id, row_number() OVER (ORDER BY {_u(42, salt + ':pick')}, id) AS rk FROM base)
  WHERE rk <= (SELECT floor(count(*) * {share}) FROM base)
)"""


def _other_value_sql(col: str, salt: str, share: float) -> str:
    return "WITH " + _BASELINE.strip() + ", " + _picked_rows(salt, share) + f""", vocab AS (
  SELECT v, CAST(row_number() OVER (ORDER BY v NULLS FIRST) - 1 AS BIGINT) AS code
  FROM (SELECT DISTINCT {col} AS v FROM base)
), m AS (SELECT count(*) AS m FROM vocab),
b AS (
  SELECT base.*, v1.code, CAST(floor({_u(42, salt + ':draw')} * (m.m - 1)) AS BIGINT) AS draw, m.m
  FROM base JOIN vocab v1 ON v1.v IS NOT DISTINCT FROM base.{col} CROSS JOIN m
)
SELECT {", ".join(("b." + c.strip()) if c.strip() != col else f"CASE WHEN p.id IS NOT NULL THEN v2.v ELSE b.{col} END AS {col}"
                  for c in _ALL_COLUMNS.split(","))}
FROM b LEFT JOIN picked p ON p.id = b.id LEFT JOIN vocab v2 ON v2.code = (b.code + 1 + b.draw) % b.m
"""


NEW_EDUCATION_CATEGORY_SQL = "WITH " + _BASELINE.strip() + ", " + _picked_rows("newcat:education", 0.05) + """
SELECT id, age, job, marital, CASE WHEN id IN (SELECT id FROM picked) THEN 'DRIFT_CATEGORY' ELSE education END
       AS education, "default", balance, housing, loan, contact, day, month, duration, campaign, pdays, previous,
       poutcome, y
FROM base
"""

JOB_SHIFT_SQL = _other_value_sql("job", "shift:job", 0.1)
LABEL_FLIP_SQL = _other_value_sql("y", "flip:y", 0.1)

# Query name -> reference SQL.
_SEGMENT_COLUMNS = ["job", "marital", "education", "default", "housing", "loan", "contact", "day", "month", "poutcome"]
WEAK_SEGMENTS_SQL = "WITH " + _CURRENT.strip() + ", " + _LATEST.strip() + """, scored AS (
  SELECT cur.*, coalesce(CAST(l.prediction = cur.y AS INT), 0) AS hit FROM latest l JOIN cur USING (record_id)
  WHERE l.model_name = 'champion' AND cur.y IS NOT NULL
), cells AS (
  """ + "\n  UNION ALL ".join(
    f"""SELECT record_id, hit, {i} AS pos, '{c}' AS col, coalesce(CAST("{c}" AS VARCHAR), 'missing') AS val FROM scored"""
    for i, c in enumerate(_SEGMENT_COLUMNS)) + """
), overall AS (SELECT count(*) AS total, avg(hit) AS acc FROM scored),
one AS (SELECT col, val, count(*) AS n, avg(hit) AS acc FROM cells GROUP BY ALL),
two AS (
  SELECT a.col AS c1, a.val AS v1, b.col AS c2, b.val AS v2, count(*) AS n, avg(a.hit) AS acc
  FROM cells a JOIN cells b ON a.record_id = b.record_id AND a.pos < b.pos GROUP BY ALL
), segments AS (
  SELECT col AS column_1, val AS value_1, NULL AS column_2, NULL AS value_2, n, acc FROM one
  UNION ALL
  SELECT c1, v1, c2, v2, two.n, two.acc FROM two JOIN one x ON (x.col, x.val) = (c1, v1) JOIN one z ON (z.col, z.val) = (c2, v2)
  WHERE two.acc < x.acc - 1e-12 AND two.acc < z.acc - 1e-12
)
SELECT column_1, value_1, column_2, value_2, n, segments.acc AS accuracy, overall.acc - segments.acc AS accuracy_gap
FROM segments, overall WHERE n >= 0.01 * total AND overall.acc - segments.acc > 0.05 + 1e-12
"""

ORACLE_SQL = {
    "flag_score": MANY_NO_SCORE_SQL,
    "value_distribution": SUBSCRIPTION_RATE_BY_MANY_NO_SQL,
    "describe_numeric": NUMERIC_DESCRIPTION_SQL,
    "top_categories": TOP_CATEGORIES_SQL,
    "crosstab_row_pct": JOB_EDUCATION_CROSSTAB_SQL,
    "box_stats": BOX_STATISTICS_SQL,
    "cast_features_string": FEATURES_AS_TEXT_SQL,
    "split_features_target": LABELS_SQL,
    "filter_top_categories": TOP_JOB_ROWS_SQL,
    "joint_label_encode": JOINT_CODES_SQL,
    "drift_jensen_shannon": CATEGORY_JENSEN_SHANNON_SQL,
    "drift_wasserstein": NUMERIC_WASSERSTEIN_SQL,
    "quality_threshold_alerts": DELIVERY_QUALITY_ALERTS_SQL,
    "label_delay_report": LABEL_DELAY_SQL,
    "late_arrival_report": LATE_ARRIVAL_SQL,
    "faceted_box_stats": AGE_BOX_BY_TOP_JOB_SQL,
    "kde_by_class": CLASS_DENSITY_SQL,
    "column_quality": COLUMN_QUALITY_SQL,
    "data_drift_report": DATA_DRIFT_REPORT_SQL,
    "drift_tests": DRIFT_TESTS_SQL,
    "target_drift_report": TARGET_DRIFT_SQL,
    "dataset_quality": DATASET_QUALITY_SQL,
    "histogram_by_class": CLASS_HISTOGRAM_SQL,
    "upsert_current_records": CURRENT_RECORDS_SQL,
    "streaming_quality_counts": BATCH_QUALITY_SQL,
    "shift_mean": BALANCE_SHIFT_SQL,
    "scale_variance": CAMPAIGN_STRETCH_SQL,
    "conditional_target_shift": LABEL_SHIFT_BY_BALANCE_SQL,
    "approx_top_categories": HEAVY_HITTERS_SQL,
    "stratified_split": STRATIFIED_SPLIT_SQL,
    "prepare_training_splits": PREPARED_SPLITS_SQL,
    "random_split": RANDOM_SPLIT_SQL,
    "sample_exact": EXACT_SAMPLE_SQL,
    "stratified_kfold": STRATIFIED_FOLDS_SQL,
    "splits_roundtrip": SPLITS_ROUNDTRIP_SQL,
    "attach_labels": TRAIN_ROWS_WITH_LABELS_SQL,
    "build_baseline_snapshot": BASELINE_SNAPSHOT_SQL,
    "make_monitoring_batch": MONITORING_BATCH_SQL,
    "target_encode": TARGET_ENCODING_SQL,
    "inject_new_category": NEW_EDUCATION_CATEGORY_SQL,
    "shift_categories": JOB_SHIFT_SQL,
    "flip_labels": LABEL_FLIP_SQL,
}
