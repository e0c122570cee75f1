"""Behaviour-feature jobs over a folder of raw logs, with SQL statements of the same results.

Each job reads its tables from ``folder`` and returns the feature table as of
2025-07-01 00:00 UTC.  The ``*_SQL`` constants state the same results in plain SQL
over the tables registered under their names; the test suite runs them in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import norm_label
from ..operators import behaviour as B
from ..operators import campaigns
from ..operators import histories as H
from ..operators import labelling as L
from ..sources.tables import Tables


def touch_lookback_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Touches per user, action and product line in the 30/60/90/180 days before the snapshot date."""
    return B.lookback_counts(Tables(spark, folder).touch_log).select(
        "uid", "action", "product_line", "n_30", "n_60", "n_90", "n_180")


def touch_recency(spark: SparkSession, folder: str) -> DataFrame:
    """Days since each user's latest touch per action and product line."""
    return B.touch_recency(Tables(spark, folder).touch_log).select(
        "uid", "action", "product_line", "last_ts", "days_since")


def category_visit_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per category in the 10/20/30 days before the snapshot date, and their shares."""
    return B.category_visit_rates(Tables(spark, folder).host_visits)


def visit_dispersion(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of each user's daily visit counts and shares per category over 30 days."""
    return B.visit_dispersion(Tables(spark, folder).host_visits)


def host_history_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Aligned host / date / frequency token strings for days 0-9, 10-19 and 20-29."""
    return B.host_history_sequences(Tables(spark, folder).host_visits)


def insurance_host_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct insurance hosts per user in 180 and 360 days."""
    return B.insurance_host_sets(Tables(spark, folder).host_visits).select("uid", "set_180", "set_360")


def call_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Call counts, talk time, interactions and hang-up shares per user over 30/60/90/120 days."""
    return B.call_statistics(Tables(spark, folder).call_records)


def call_token_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Keypress, rule and intent token strings per user over 30/60/90/120 days."""
    return B.call_token_histories(Tables(spark, folder).call_records)


def funnel_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Registered / ordered / paid flags within 90 days after the snapshot date."""
    t = Tables(spark, folder)
    return B.funnel_labels(t.user_snapshot, t.conversions)


def attach_outputs_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Click-on-insurance touch counts attached to every snapshot row; users without touches get null."""
    t = Tables(spark, folder)
    clicks = t.touch_log.filter((norm_label(F.col("action")) == "click") & (norm_label(F.col("product_line")) == "insure"))
    counts = (B.lookback_counts(clicks)
              .select("uid", F.col("n_30").alias("click_insure_30"), F.col("n_180").alias("click_insure_180")))
    return t.user_snapshot.select("uid", "ordered").join(counts, "uid", "left")


def product_history_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Product and date token strings per user and kind of touch for days 0-9 and 10-19."""
    return H.product_history_sequences(Tables(spark, folder).touch_log)


def host_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Category terms of every labelled host."""
    t = Tables(spark, folder)
    return L.host_terms(L.label_domains(t.site_domains, t.taxonomy_terms, t.model_answers), t.site_domains)


def label_history_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Category and date token strings of each user's visits for days 0-9 and 10-19."""
    return H.label_history_sequences(host_terms(spark, folder), Tables(spark, folder).host_visits)


def campaign_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Touches, reach and credited conversions per channel and product."""
    t = Tables(spark, folder)
    return campaigns.campaign_performance(t.touch_log, t.conversions)


_AS_OF = "TIMESTAMPTZ '2025-07-01 00:00:00+00'"


def _since(days: int) -> str:
    return f"({_AS_OF} - INTERVAL {days} DAY)"


def _norm(col: str) -> str:
    return f"lower(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'))"


def _host(col: str) -> str:
    return f"regexp_replace(regexp_replace({_norm(col)}, '^www\\.', ''), '\\.+$', '')"


_CLEAN_TOUCHES = f"""
  SELECT DISTINCT touch_id, uid, ts, {_norm('action')} AS action, {_norm('product_line')} AS product_line
  FROM touch_log WHERE uid IS NOT NULL AND ts < {_AS_OF}
"""
_VALID_TOUCH = ("action IN ('send','click','call','pick','call_send','call_click') "
                "AND product_line IN ('insure','loan')")

TOUCH_LOOKBACK_COUNTS_SQL = f"""
WITH t AS ({_CLEAN_TOUCHES})
SELECT uid, action, product_line,
  count(*) FILTER (WHERE ts >= {_since(30)}) AS n_30,
  count(*) FILTER (WHERE ts >= {_since(60)}) AS n_60,
  count(*) FILTER (WHERE ts >= {_since(90)}) AS n_90,
  count(*) AS n_180
FROM t WHERE {_VALID_TOUCH} AND ts >= {_since(180)}
GROUP BY uid, action, product_line
"""

TOUCH_RECENCY_SQL = f"""
WITH t AS ({_CLEAN_TOUCHES})
SELECT uid, action, product_line, max(ts) AS last_ts,
  CAST(DATE '2025-07-01' - CAST(timezone('UTC', max(ts)) AS DATE) AS INTEGER) AS days_since
FROM t WHERE {_VALID_TOUCH}
GROUP BY uid, action, product_line
"""

_CLEAN_VISITS = f"""
  SELECT DISTINCT visit_id, uid, ts, {_host('host')} AS host, {_norm('category')} AS category
  FROM host_visits WHERE uid IS NOT NULL AND ts < {_AS_OF}
"""
_CATEGORIES = "SELECT unnest(['all','ins','loan','credit','car','pro','edu','inv','health']) AS category"

CATEGORY_VISIT_RATES_SQL = f"""
WITH v AS ({_CLEAN_VISITS}),
users AS (SELECT DISTINCT uid FROM v WHERE ts >= {_since(30)}),
grid AS (SELECT uid, w.window_days, c.category FROM users,
         (SELECT unnest([10, 20, 30]) AS window_days) w, ({_CATEGORIES}) c),
cnt AS (
  SELECT g.uid, g.window_days, g.category,
         count(v.visit_id) AS visits
  FROM grid g LEFT JOIN v ON v.uid = g.uid
    AND v.ts >= {_AS_OF} - to_days(g.window_days)
    AND (g.category = 'all' OR v.category = g.category)
  GROUP BY g.uid, g.window_days, g.category)
SELECT c.uid, CAST(c.window_days AS INTEGER) AS window_days, c.category, c.visits,
  CASE WHEN a.visits = 0 THEN NULL ELSE c.visits / a.visits END AS rate
FROM cnt c JOIN cnt a ON a.uid = c.uid AND a.window_days = c.window_days AND a.category = 'all'
"""

VISIT_DISPERSION_SQL = f"""
WITH v AS ({_CLEAN_VISITS}),
d AS (SELECT uid, CAST(timezone('UTC', ts) AS DATE) AS day, category FROM v
      WHERE ts >= {_since(30)}),
users AS (SELECT DISTINCT uid FROM d),
days AS (SELECT CAST(DATE '2025-07-01' - INTERVAL (i) DAY AS DATE) AS day FROM range(1, 31) t(i)),
grid AS (SELECT uid, day, category FROM users, days, ({_CATEGORIES}) c),
x AS (
  SELECT g.uid, g.day, g.category,
    (SELECT count(*) FROM d WHERE d.uid = g.uid AND d.day = g.day
       AND (g.category = 'all' OR d.category = g.category)) AS x,
    (SELECT count(*) FROM d WHERE d.uid = g.uid AND d.day = g.day) AS a
  FROM grid g),
s AS (SELECT uid, category, CAST(x AS DOUBLE) AS x, CASE WHEN a = 0 THEN 0.0 ELSE x / a END AS s FROM x)
SELECT uid, category,
  avg(x) AS count_avg, stddev_samp(x) AS count_sd,
  CASE WHEN avg(x) = 0 THEN NULL ELSE stddev_samp(x) / avg(x) END AS count_cv,
  avg(s) AS share_avg, stddev_samp(s) AS share_sd,
  CASE WHEN avg(s) = 0 THEN NULL ELSE stddev_samp(s) / avg(s) END AS share_cv
FROM s GROUP BY uid, category
"""

HOST_HISTORY_SEQUENCES_SQL = f"""
WITH v AS ({_CLEAN_VISITS}),
d AS (SELECT uid, CAST(timezone('UTC', ts) AS DATE) AS day, host FROM v WHERE ts >= {_since(30)}),
p AS (SELECT uid,
        CASE WHEN DATE '2025-07-01' - day - 1 < 10 THEN '0009'
             WHEN DATE '2025-07-01' - day - 1 < 20 THEN '1019' ELSE '2029' END AS bucket,
        day, host, count(*) AS freq
      FROM d GROUP BY ALL)
SELECT uid, bucket,
  string_agg(host, ' ' ORDER BY day, host) AS hosts,
  string_agg(strftime(day, '%Y%m%d'), ' ' ORDER BY day, host) AS dates,
  string_agg(CAST(freq AS VARCHAR), ' ' ORDER BY day, host) AS freqs
FROM p GROUP BY uid, bucket
"""

INSURANCE_HOST_SETS_SQL = f"""
WITH v AS (SELECT uid, ts, {_host('host')} AS host FROM host_visits
           WHERE uid IS NOT NULL AND ts < {_AS_OF} AND ts >= {_since(360)} AND {_norm('category')} = 'ins')
SELECT uid,
  coalesce(string_agg(DISTINCT host, ' ' ORDER BY host) FILTER (WHERE ts >= {_since(180)}), '') AS set_180,
  string_agg(DISTINCT host, ' ' ORDER BY host) AS set_360
FROM v GROUP BY uid
"""

CALL_STATISTICS_SQL = f"""
WITH c AS (SELECT * FROM call_records WHERE uid IS NOT NULL AND started_at < {_AS_OF}
           AND started_at >= {_since(120)}),
g AS (SELECT DISTINCT uid, w.window_days FROM c, (SELECT unnest([30, 60, 90, 120]) AS window_days) w),
j AS (SELECT g.uid, g.window_days, c.call_id, c.duration_s, c.interact, c.say_count, c.hangup_side
      FROM g LEFT JOIN c ON c.uid = g.uid AND c.started_at >= {_AS_OF} - to_days(g.window_days))
SELECT uid, CAST(window_days AS INTEGER) AS window_days, count(call_id) AS calls,
  coalesce(sum(duration_s), 0.0) AS duration,
  coalesce(CAST(sum(interact) AS BIGINT), 0) AS interact, coalesce(CAST(sum(say_count) AS BIGINT), 0) AS say_count,
  count(*) FILTER (WHERE hangup_side = 1) AS hangup_1,
  count(*) FILTER (WHERE hangup_side = 2) AS hangup_2,
  CASE WHEN count(*) FILTER (WHERE hangup_side IN (1, 2)) = 0 THEN NULL
       ELSE count(*) FILTER (WHERE hangup_side = 1) / count(*) FILTER (WHERE hangup_side IN (1, 2)) END
    AS hangup_1_prob
FROM j GROUP BY uid, window_days
"""

_TOKENS = "list_filter(regexp_split_to_array({c}, '\\s+'), lambda x: x <> '')"

CALL_TOKEN_HISTORIES_SQL = f"""
WITH c AS (SELECT uid, call_id, started_at,
             {_norm('keypress')} AS keypress, {_norm('rule_name')} AS rule_name, {_norm('semantic')} AS semantic
           FROM call_records WHERE uid IS NOT NULL AND started_at < {_AS_OF} AND started_at >= {_since(120)}),
g AS (SELECT DISTINCT uid, w.window_days FROM c, (SELECT unnest([30, 60, 90, 120]) AS window_days) w),
j AS (SELECT g.uid, g.window_days, c.call_id, c.started_at, c.keypress, c.rule_name, c.semantic
      FROM g LEFT JOIN c ON c.uid = g.uid AND c.started_at >= {_AS_OF} - to_days(g.window_days))
SELECT uid, CAST(window_days AS INTEGER) AS window_days,
  coalesce(array_to_string(flatten(list({_TOKENS.format(c='coalesce(keypress, \'\')')} ORDER BY started_at, call_id) FILTER (WHERE call_id IS NOT NULL)), ' '), '')
    AS keypress,
  coalesce(array_to_string(flatten(list({_TOKENS.format(c='coalesce(rule_name, \'\')')} ORDER BY started_at, call_id) FILTER (WHERE call_id IS NOT NULL)), ' '), '')
    AS rule_name,
  coalesce(array_to_string(flatten(list({_TOKENS.format(c='coalesce(semantic, \'\')')} ORDER BY started_at, call_id) FILTER (WHERE call_id IS NOT NULL)), ' '), '')
    AS semantic
FROM j GROUP BY uid, window_days
"""

FUNNEL_LABELS_SQL = f"""
WITH e AS (SELECT uid, {_norm('stage')} AS stage FROM conversions
           WHERE event_ts >= {_AS_OF} AND event_ts < {_AS_OF} + INTERVAL 90 DAY)
SELECT s.uid,
  CAST(EXISTS (SELECT 1 FROM e WHERE e.uid = s.uid AND e.stage = 'regged') AS INTEGER) AS regged,
  CAST(EXISTS (SELECT 1 FROM e WHERE e.uid = s.uid AND e.stage = 'ordered') AS INTEGER) AS ordered,
  CAST(EXISTS (SELECT 1 FROM e WHERE e.uid = s.uid AND e.stage = 'paid') AS INTEGER) AS paid
FROM user_snapshot s
"""

ATTACH_OUTPUTS_BY_KEY_SQL = f"""
WITH t AS ({_CLEAN_TOUCHES}),
c AS (SELECT uid, count(*) FILTER (WHERE ts >= {_since(30)}) AS click_insure_30, count(*) AS click_insure_180
      FROM t WHERE action = 'click' AND product_line = 'insure' AND ts >= {_since(180)} GROUP BY uid)
SELECT s.uid, s.ordered, c.click_insure_30, c.click_insure_180
FROM user_snapshot s LEFT JOIN c ON c.uid = s.uid
"""


def attribute_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Each registration, order and payment with the user's last marketing touch in the 30 days before it."""
    t = Tables(spark, folder)
    return B.attribute_conversions(t.conversions, t.touch_log)


def daily_new_old_users(spark: SparkSession, folder: str) -> DataFrame:
    """New and returning users per day of the whole visit log."""
    return B.daily_new_old_users(Tables(spark, folder).host_visits)


ATTRIBUTE_CONVERSIONS_SQL = """
WITH e AS (SELECT DISTINCT uid, lower(trim(stage)) AS stage, event_ts FROM conversions
           WHERE lower(trim(stage)) IN ('regged', 'ordered', 'paid')),
m AS (SELECT e.*, t.touch_id, t.ts AS touch_ts, t.action, t.channel, t.product_code,
             row_number() OVER (PARTITION BY e.uid, e.stage, e.event_ts ORDER BY t.ts DESC NULLS LAST, t.touch_id DESC) AS n
      FROM e LEFT JOIN touch_log t ON t.uid = e.uid AND t.ts < e.event_ts AND t.ts >= e.event_ts - INTERVAL 30 DAY)
SELECT uid, stage, event_ts, touch_id, touch_ts, action, channel, product_code FROM m WHERE n = 1
"""

DAILY_NEW_OLD_USERS_SQL = """
WITH d AS (SELECT DISTINCT uid, strftime(ts, '%Y%m%d')::INT AS p_date FROM host_visits WHERE uid IS NOT NULL),
f AS (SELECT *, min(p_date) OVER (PARTITION BY uid) AS first FROM d)
SELECT p_date, count(*) FILTER (WHERE p_date = first) AS new_users, count(*) FILTER (WHERE p_date > first) AS old_users
FROM f GROUP BY p_date
"""

PRODUCT_HISTORY_SEQUENCES_SQL = r"""
WITH t AS (SELECT DISTINCT uid, lower(trim(action, E' \t\n\r')) AS a, lower(trim(channel, E' \t\n\r')) AS c,
    date_diff('day', CAST(ts AT TIME ZONE 'UTC' AS DATE), DATE '2025-07-01') - 1 AS k, strftime(ts AT TIME ZONE 'UTC', '%Y%m%d') AS d,
    regexp_replace(product_code, '\s', '_', 'g') AS p
  FROM touch_log WHERE uid IS NOT NULL AND product_code <> ''),
e AS (SELECT DISTINCT uid, CASE WHEN a = 'click' THEN 'clicked' WHEN a = 'call' THEN 'called' WHEN a = 'pick' THEN 'picked'
    WHEN a = 'send' AND c = 'sms' THEN 'sms_sent' WHEN a = 'send' AND c = 'outbound' THEN 'outbound_sent' END AS kind,
    CASE WHEN k < 10 THEN '0009' ELSE '1019' END AS bucket, d, p FROM t WHERE k BETWEEN 0 AND 19)
SELECT uid, kind, bucket, string_agg(p, ' ' ORDER BY d, p) AS products, string_agg(d, ' ' ORDER BY d, p) AS dates
FROM e WHERE kind IS NOT NULL GROUP BY uid, kind, bucket
"""

CAMPAIGN_PERFORMANCE_SQL = f"""
WITH t AS (SELECT DISTINCT ON (touch_id) *, lower(trim(action, E' \\t\\n\\r')) AS a FROM touch_log),
g AS (SELECT channel, product_code, count(*) AS touches, count(DISTINCT uid) AS users,
    count(*) FILTER (WHERE a = 'send') AS sends, count(*) FILTER (WHERE a = 'click') AS clicks FROM t GROUP BY ALL),
c AS ({ATTRIBUTE_CONVERSIONS_SQL}),
m AS (SELECT uid, lower(trim(stage)) AS stage, event_ts, max(CASE WHEN amount IS NULL OR isnan(amount) THEN 0 ELSE amount END) AS amount
  FROM conversions GROUP BY ALL),
e AS (SELECT c.channel, c.product_code, count(*) FILTER (WHERE stage = 'regged') AS regged, count(*) FILTER (WHERE stage = 'ordered') AS ordered,
    count(*) FILTER (WHERE stage = 'paid') AS paid, coalesce(sum(amount) FILTER (WHERE stage = 'paid'), 0) AS paid_amount
  FROM c JOIN m USING (uid, stage, event_ts) WHERE touch_id IS NOT NULL GROUP BY ALL)
SELECT g.*, coalesce(regged, 0) AS regged, coalesce(ordered, 0) AS ordered, coalesce(paid, 0) AS paid, coalesce(paid_amount, 0) AS paid_amount
FROM g LEFT JOIN e ON g.channel = e.channel AND g.product_code IS NOT DISTINCT FROM e.product_code
"""
