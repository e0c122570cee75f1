"""Evaluation and split jobs, with SQL statements of the same results.

Metric jobs score the snapshot's targets ``(regged, ordered, paid)`` against the
stand-in predictions ``(score_1, score_2, score_3)``; split jobs assign seeded,
partition-independent train/test splits and folds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import metrics as M
from ..operators import splits as S
from ..sources.tables import Tables

HEADS = (("regged", "regged", "score_1"), ("ordered", "ordered", "score_2"), ("paid", "paid", "score_3"))


def log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Mean clipped binary cross-entropy over users and the three heads."""
    return M.log_loss(Tables(spark, folder).user_snapshot, HEADS)


def focal_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Focal loss (alpha 0.5, gamma 3) summed over heads and averaged over users."""
    return M.focal_loss(Tables(spark, folder).user_snapshot, HEADS)


def binary_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Thresholded accuracy per head and pooled."""
    return M.binary_accuracy(Tables(spark, folder).user_snapshot, HEADS)


def roc_auc_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """ROC area on 200 thresholds per head and pooled."""
    return M.roc_auc(Tables(spark, folder).user_snapshot, HEADS)


def regression_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted MSE of main and auxiliary stand-in predictions of the average price."""
    snap = Tables(spark, folder).user_snapshot
    return M.regression_errors(snap, F.col("avg_price") / 1000, F.col("score_1") * 5, F.col("score_2") * 5)


def multiclass_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-entropy and accuracy of the softmax of the first ten embedding elements against the label."""
    emb = Tables(spark, folder).embeddings
    x10 = F.transform(F.slice("embedding", 1, 10), lambda v: v.cast("double"))
    rows = emb.filter((F.size("embedding") >= 10) & ~F.exists(F.slice("embedding", 1, 10), lambda v: v.isNull()))
    return M.multiclass_metrics(rows, "label", M.softmax(x10))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """80/20 train/test split of snapshot users keeping every target combination's share."""
    return S.stratified_split(Tables(spark, folder).user_snapshot, "uid", ("regged", "ordered", "paid"))


def stratified_folds(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Three cross-validation folds per value of the ordered target."""
    snap = Tables(spark, folder).user_snapshot.select("uid", F.coalesce(F.col("ordered"), F.lit(0)).alias("label"))
    return S.assign_folds(snap, ["uid"], ["label"], seed, 3)


def preview_rows(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first 20 touches by time, id and the remaining columns, with positions."""
    touches = Tables(spark, folder).touch_log
    order = ["ts", "touch_id", "uid", "ingest_ts", "action", "product_line", "product_code", "channel", "detail"]
    return S.preview(touches, order, n).select("pos", *touches.columns)


_HEADS_SQL = """SELECT regged AS y, score_1 AS p, 'regged' AS head FROM user_snapshot
  UNION ALL SELECT ordered, score_2, 'ordered' FROM user_snapshot
  UNION ALL SELECT paid, score_3, 'paid' FROM user_snapshot"""
_CELLS_SQL = f"""c AS (SELECT head, CAST(y AS DOUBLE) AS y, p FROM ({_HEADS_SQL})
  WHERE y IS NOT NULL AND p IS NOT NULL AND NOT isnan(p))"""

LOG_LOSS_SQL = f"""
WITH {_CELLS_SQL}, v AS (SELECT y, least(greatest(p, 1e-7), 1 - 1e-7) AS p FROM c)
SELECT avg(-(y * ln(p) + (1 - y) * ln(1 - p))) AS log_loss, count(*) AS cells FROM v
"""


def _focal_cell(y: str, p: str) -> str:
    pc = f"least(greatest({p}, 1e-7), 1 - 1e-7)"
    pt = f"(CASE WHEN {y} = 1 THEN {pc} ELSE 1 - {pc} END)"
    at = f"(CASE WHEN {y} = 1 THEN 0.5 ELSE 0.5 END)"
    return f"(-{at} * pow(1 - {pt}, 3) * ln({pt}))"


FOCAL_LOSS_SQL = f"""
SELECT avg({_focal_cell('regged', 'score_1')} + {_focal_cell('ordered', 'score_2')} + {_focal_cell('paid', 'score_3')})
  AS focal_loss, count(*) AS n_rows
FROM user_snapshot
WHERE regged IS NOT NULL AND ordered IS NOT NULL AND paid IS NOT NULL
  AND score_1 IS NOT NULL AND score_2 IS NOT NULL AND score_3 IS NOT NULL
  AND NOT isnan(score_1) AND NOT isnan(score_2) AND NOT isnan(score_3)
"""

BINARY_ACCURACY_SQL = f"""
WITH {_CELLS_SQL}, r AS (SELECT head, CAST((p > 0.5) = (y = 1) AS DOUBLE) AS ok FROM c)
SELECT head, avg(ok) AS accuracy, count(*) AS cells FROM r GROUP BY head
UNION ALL SELECT 'all', avg(ok), count(*) FROM r
"""

ROC_AUC_THRESHOLDS_SQL = f"""
WITH {_CELLS_SQL},
cells AS (SELECT head, y, p FROM c UNION ALL SELECT 'all', y, p FROM c),
t AS (SELECT k, CASE WHEN k = 0 THEN -1e-7 WHEN k = 199 THEN 1 + 1e-7 ELSE k / 199.0 END AS t FROM range(200) r(k)),
tot AS (SELECT head, count(*) FILTER (WHERE y = 1) AS positives, count(*) FILTER (WHERE y = 0) AS negatives
        FROM cells GROUP BY head),
pt AS (SELECT cells.head, t.k, count(*) FILTER (WHERE y = 1 AND p > t.t) AS tp,
              count(*) FILTER (WHERE y = 0 AND p > t.t) AS fp
       FROM cells, t GROUP BY cells.head, t.k),
xy AS (SELECT pt.head, k, fp / negatives AS x, tp / positives AS yv FROM pt JOIN tot USING (head)),
seg AS (SELECT head, k, x, yv, lead(x) OVER (PARTITION BY head ORDER BY k) AS x2,
               lead(yv) OVER (PARTITION BY head ORDER BY k) AS y2 FROM xy)
SELECT tot.head, CASE WHEN positives > 0 AND negatives > 0 THEN a.area END AS auc, positives, negatives
FROM tot JOIN (SELECT head, sum((x - x2) * (yv + y2) / 2) AS area FROM seg WHERE x2 IS NOT NULL GROUP BY head) a
  USING (head)
"""

REGRESSION_ERRORS_SQL = """
WITH r AS (SELECT avg_price / 1000 AS y, score_1 * 5 AS m, score_2 * 5 AS a FROM user_snapshot
           WHERE avg_price IS NOT NULL AND score_1 IS NOT NULL AND score_2 IS NOT NULL),
e AS (SELECT avg(pow(m - y, 2)) AS mse_main, avg(pow(a - y, 2)) AS mse_aux, count(*) AS n_rows FROM r)
SELECT mse_main, mse_aux, sqrt(mse_main) AS rmse_main, sqrt(mse_aux) AS rmse_aux,
  0.9 * mse_main + 0.1 * mse_aux AS weighted, n_rows FROM e
"""

MULTICLASS_METRICS_SQL = """
WITH r AS (SELECT label AS y, list_transform(embedding[1:10], lambda v: CAST(v AS DOUBLE)) AS x FROM embeddings
           WHERE label IS NOT NULL AND label BETWEEN 0 AND 9 AND len(embedding) >= 10
             AND list_count(embedding[1:10]) = 10),
s AS (SELECT y, x, list_max(x) AS m FROM r),
e AS (SELECT y, x, list_transform(x, lambda v: exp(v - m)) AS ex FROM s),
p AS (SELECT y, x, ex[y + 1] / list_sum(ex) AS py, list_position(x, list_max(x)) - 1 AS arg FROM e)
SELECT avg(-ln(greatest(py, 1e-7))) AS cross_entropy, avg(CAST(arg = y AS DOUBLE)) AS accuracy, count(*) AS n_rows
FROM p
"""

_HASH_SQL = "('0x' || substr(md5({key} || '|42'), 1, 8))::BIGINT"

STRATIFIED_SPLIT_SQL = f"""
WITH s AS (SELECT uid, CAST(coalesce(regged, 0) AS VARCHAR) || CAST(coalesce(ordered, 0) AS VARCHAR)
                  || CAST(coalesce(paid, 0) AS VARCHAR) AS stratum, {_HASH_SQL.format(key='uid')} AS h
           FROM user_snapshot),
r AS (SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY h, uid) AS rn,
             count(*) OVER (PARTITION BY stratum) AS n FROM s)
SELECT uid, stratum, CASE WHEN rn <= floor(n * 0.2 + 0.5) THEN 'test' ELSE 'train' END AS split FROM r
"""

STRATIFIED_FOLDS_SQL = f"""
WITH s AS (SELECT uid, coalesce(ordered, 0) AS label, {_HASH_SQL.format(key='uid')} AS h FROM user_snapshot)
SELECT uid, label, CAST((row_number() OVER (PARTITION BY label ORDER BY h, uid) - 1) % 3 AS INTEGER) AS fold FROM s
"""

PREVIEW_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ts, touch_id) AS INTEGER) AS pos, * FROM (
  SELECT * FROM touch_log ORDER BY ts, touch_id LIMIT 20)
"""
