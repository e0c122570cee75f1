"""Per-user behaviour features computed from the raw event logs.

Every operator takes an ``as_of`` instant and reads only rows strictly before it
(funnel labels read a horizon after it).  The time filters are plain timestamp
comparisons, so they reach the Parquet scan as pushed filters.

Skew: the logs hold a placeholder user with a large share of all rows.  All
aggregations here are plain ``groupBy`` aggregates, so Spark combines rows
map-side before the shuffle and a hot user costs one partial row per task.
De-duplication by event id shuffles on the id, which spreads a hot user evenly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import as_instant, compact_date, days_before, instant_lit, utc_date
from ..functions.text import norm_label, normalize_host, ws_tokens
from ..session import one_per_key
from ..spec import FUNNEL_STAGES, PRODUCT_LINES, TOUCH_ACTIONS, VISIT_CATEGORIES

DEFAULT_AS_OF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def _window_start(as_of, days: int) -> dt.datetime:
    return as_instant(as_of) - dt.timedelta(days=days)


def _in_range(ts: Column, as_of, days: int | None) -> Column:
    cond = ts < instant_lit(as_of)
    if days is not None:
        cond = cond & (ts >= F.lit(_window_start(as_of, days)))
    return cond


# --------------------------------------------------------------------------- touches

def clean_touches(touch_log: DataFrame) -> DataFrame:
    """Valid touches: known action and product line (trimmed, lower-cased) and a user id."""
    return (
        touch_log
        .select("touch_id", "uid", "ts",
                norm_label(F.col("action")).alias("action"),
                norm_label(F.col("product_line")).alias("product_line"))
        .filter(F.col("uid").isNotNull()
                & F.col("action").isin(*TOUCH_ACTIONS)
                & F.col("product_line").isin(*PRODUCT_LINES))
    )


def lookback_counts(touch_log: DataFrame, as_of=DEFAULT_AS_OF, windows=(30, 60, 90, 180)) -> DataFrame:
    """Touches per (uid, action, product_line) in each look-back window; re-deliveries count once."""
    longest = max(windows)
    touches = one_per_key(clean_touches(touch_log.filter(_in_range(F.col("ts"), as_of, longest))), "touch_id")
    k = days_before(F.col("ts"), as_of)
    return (
        touches.groupBy("uid", "action", "product_line")
        .agg(*[F.count_if(k < F.lit(n)).alias(f"n_{n}") for n in windows])
    )


def touch_recency(touch_log: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Latest touch before ``as_of`` per (uid, action, product_line) and the days since it."""
    touches = clean_touches(touch_log.filter(F.col("ts") < instant_lit(as_of)))
    as_of_date = F.lit(as_instant(as_of).date())
    return (
        touches.groupBy("uid", "action", "product_line")
        .agg(F.max("ts").alias("last_ts"))
        .withColumn("days_since", F.datediff(as_of_date, utc_date(F.col("last_ts"))))
    )


# --------------------------------------------------------------------------- host visits

def clean_visits(host_visits: DataFrame) -> DataFrame:
    """Visits with a user, normalised host and category, one row per visit id."""
    visits = (
        host_visits
        .filter(F.col("uid").isNotNull())
        .select("visit_id", "uid", "ts",
                normalize_host(F.col("host")).alias("host"),
                norm_label(F.col("category")).alias("category"))
    )
    return one_per_key(visits, "visit_id")


def _category_col(cat: str) -> Column:
    return F.lit(True) if cat == "all" else (F.col("category") == F.lit(cat))


def category_visit_rates(host_visits: DataFrame, as_of=DEFAULT_AS_OF, windows=(10, 20, 30)) -> DataFrame:
    """Visits per category and window, and their share of all visits in the window (27 rows per user)."""
    visits = clean_visits(host_visits.filter(_in_range(F.col("ts"), as_of, max(windows))))
    k = days_before(F.col("ts"), as_of)
    cats = ("all", *VISIT_CATEGORIES)
    aggs = [F.count_if((k < F.lit(n)) & _category_col(c)).alias(f"v_{n}_{c}") for n in windows for c in cats]
    wide = visits.groupBy("uid").agg(*aggs)
    cells = F.array(*[
        F.struct(F.lit(n).alias("window_days"), F.lit(c).alias("category"),
                 F.col(f"v_{n}_{c}").alias("visits"),
                 F.try_divide(F.col(f"v_{n}_{c}").cast("double"), F.col(f"v_{n}_all").cast("double")).alias("rate"))
        for n in windows for c in cats
    ])
    return wide.select("uid", F.inline(cells))


def visit_dispersion(host_visits: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Mean, sample deviation and variation coefficient of daily counts and shares over ``days`` days.

    Idle days count as zero, so the sums over active days are divided by the full day count.
    """
    as_of_day = as_instant(as_of).replace(hour=0, minute=0, second=0, microsecond=0)
    lo = as_of_day - dt.timedelta(days=days)
    visits = clean_visits(host_visits.filter((F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(as_of_day))))
    cats = ("all", *VISIT_CATEGORIES)
    daily = (visits.groupBy("uid", utc_date(F.col("ts")).alias("day"))
             .agg(*[F.count_if(_category_col(c)).alias(c) for c in cats]))
    per_user = []
    for c in cats:
        x = F.col(c).cast("double")
        s = x / F.col("all").cast("double")
        per_user += [F.sum(x).alias(f"{c}_sx"), F.sum(x * x).alias(f"{c}_sxx"),
                     F.sum(s).alias(f"{c}_ss"), F.sum(s * s).alias(f"{c}_sss")]
    sums = daily.groupBy("uid").agg(*per_user)
    n = float(days)

    def moments(s1: Column, s2: Column):
        mean = s1 / F.lit(n)
        var = F.greatest((s2 - s1 * s1 / F.lit(n)) / F.lit(n - 1), F.lit(0.0))
        sd = F.sqrt(var)
        return mean, sd, F.when(mean != F.lit(0.0), sd / mean)

    rows = []
    for c in cats:
        ca, csd, ccv = moments(F.col(f"{c}_sx"), F.col(f"{c}_sxx"))
        sa, ssd, scv = moments(F.col(f"{c}_ss"), F.col(f"{c}_sss"))
        rows.append(F.struct(F.lit(c).alias("category"), ca.alias("count_avg"), csd.alias("count_sd"),
                             ccv.alias("count_cv"), sa.alias("share_avg"), ssd.alias("share_sd"),
                             scv.alias("share_cv")))
    return sums.select("uid", F.inline(F.array(*rows)))


def host_history_sequences(host_visits: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Aligned host, date and frequency strings per user for days 0-9, 10-19 and 20-29 before ``as_of``."""
    as_of_day = as_instant(as_of).replace(hour=0, minute=0, second=0, microsecond=0)
    lo = as_of_day - dt.timedelta(days=30)
    visits = clean_visits(host_visits.filter((F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(as_of_day))))
    day = utc_date(F.col("ts"))
    k = F.datediff(F.lit(as_of_day.date()), day) - F.lit(1)
    bucket = (F.when(k < 10, F.lit("0009")).when(k < 20, F.lit("1019")).otherwise(F.lit("2029")))
    pairs = (visits.groupBy("uid", bucket.alias("bucket"), day.alias("day"), "host")
             .agg(F.count(F.lit(1)).alias("freq")))
    entries = F.array_sort(F.collect_list(F.struct("day", "host", "freq")))
    return (
        pairs.groupBy("uid", "bucket").agg(entries.alias("e"))
        .select("uid", "bucket",
                F.array_join(F.transform("e", lambda x: x["host"]), " ").alias("hosts"),
                F.array_join(F.transform("e", lambda x: compact_date(x["day"])), " ").alias("dates"),
                F.array_join(F.transform("e", lambda x: x["freq"].cast("string")), " ").alias("freqs"))
    )


def insurance_host_sets(host_visits: DataFrame, as_of=DEFAULT_AS_OF, short: int = 180, long: int = 360) -> DataFrame:
    """Distinct insurance hosts per user in the short and long windows, sorted and space-joined."""
    visits = (host_visits
              .filter(_in_range(F.col("ts"), as_of, long) & F.col("uid").isNotNull())
              .select("uid", "ts", normalize_host(F.col("host")).alias("host"),
                      norm_label(F.col("category")).alias("category"))
              .filter(F.col("category") == F.lit("ins")))
    recent = F.col("ts") >= F.lit(_window_start(as_of, short))
    per_host = visits.groupBy("uid", "host").agg(F.max(recent.cast("int")).alias("recent"))
    return (
        per_host.groupBy("uid")
        .agg(F.array_join(F.array_sort(F.collect_list(F.when(F.col("recent") == 1, F.col("host")))), " ")
             .alias(f"set_{short}"),
             F.array_join(F.array_sort(F.collect_list("host")), " ").alias(f"set_{long}"))
    )


# --------------------------------------------------------------------------- calls

def call_statistics(call_records: DataFrame, as_of=DEFAULT_AS_OF, windows=(30, 60, 90, 120)) -> DataFrame:
    """Call counts, talk time, interactions and hang-up shares per user and window."""
    calls = call_records.filter(_in_range(F.col("started_at"), as_of, max(windows)) & F.col("uid").isNotNull())
    k = days_before(F.col("started_at"), as_of)
    aggs = []
    for n in windows:
        w = k < F.lit(n)
        aggs += [
            F.count_if(w).alias(f"calls_{n}"),
            F.coalesce(F.sum(F.when(w, F.col("duration_s"))), F.lit(0.0)).alias(f"duration_{n}"),
            F.coalesce(F.sum(F.when(w, F.col("interact").cast("long"))), F.lit(0)).alias(f"interact_{n}"),
            F.coalesce(F.sum(F.when(w, F.col("say_count").cast("long"))), F.lit(0)).alias(f"say_count_{n}"),
            F.count_if(w & (F.col("hangup_side") == 1)).alias(f"hangup_1_{n}"),
            F.count_if(w & (F.col("hangup_side") == 2)).alias(f"hangup_2_{n}"),
        ]
    wide = calls.groupBy("uid").agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(n).alias("window_days"), F.col(f"calls_{n}").alias("calls"),
                 F.col(f"duration_{n}").alias("duration"), F.col(f"interact_{n}").alias("interact"),
                 F.col(f"say_count_{n}").alias("say_count"), F.col(f"hangup_1_{n}").alias("hangup_1"),
                 F.col(f"hangup_2_{n}").alias("hangup_2"),
                 F.try_divide(F.col(f"hangup_1_{n}").cast("double"),
                              (F.col(f"hangup_1_{n}") + F.col(f"hangup_2_{n}")).cast("double"))
                 .alias("hangup_1_prob"))
        for n in windows
    ])
    return wide.select("uid", F.inline(rows))


def call_token_histories(call_records: DataFrame, as_of=DEFAULT_AS_OF, windows=(30, 60, 90, 120),
                         columns=("keypress", "rule_name", "semantic")) -> DataFrame:
    """Keypress, rule and intent tokens per user and window, in call order, as token strings.

    Calls are first folded per (user, day before ``as_of``) so the per-user list has at most
    one entry per day of the longest window, whatever the number of calls.
    """
    calls = call_records.filter(_in_range(F.col("started_at"), as_of, max(windows)) & F.col("uid").isNotNull())
    k = days_before(F.col("started_at"), as_of)
    norm = [F.array_join(ws_tokens(F.lower(F.col(c))), " ").alias(c) for c in columns]
    daily = (calls.select("uid", k.alias("k"), "started_at", "call_id", *norm)
             .groupBy("uid", "k")
             .agg(F.array_sort(F.collect_list(F.struct("started_at", "call_id", *columns))).alias("calls")))
    def day_text(c: str) -> Column:
        texts = F.transform("calls", lambda x: x[c])
        return F.array_join(F.filter(texts, lambda t: t != F.lit("")), " ").alias(c)

    daily = daily.select("uid", "k", *[day_text(c) for c in columns])
    per_user = daily.groupBy("uid").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("k")).alias("order"), "k", *columns))).alias("days"))

    def joined(c: str, n: int) -> Column:
        parts = F.filter("days", lambda d: (d["k"] < F.lit(n)) & (d[c] != F.lit("")))
        return F.array_join(F.transform(parts, lambda d: d[c]), " ")

    rows = F.array(*[
        F.struct(F.lit(n).alias("window_days"), *[joined(c, n).alias(c) for c in columns])
        for n in windows
    ])
    with_calls = F.exists("days", lambda d: d["k"] < F.lit(max(windows)))
    return per_user.filter(with_calls).select("uid", F.inline(rows))


# --------------------------------------------------------------------------- funnel

def funnel_labels(user_snapshot: DataFrame, conversions: DataFrame, as_of=DEFAULT_AS_OF,
                  horizon_days: int = 90) -> DataFrame:
    """Registered / ordered / paid flags in ``[as_of, as_of + horizon)`` for every snapshot user."""
    start = as_instant(as_of)
    end = start + dt.timedelta(days=horizon_days)
    events = (conversions
              .filter((F.col("event_ts") >= F.lit(start)) & (F.col("event_ts") < F.lit(end)))
              .select("uid", norm_label(F.col("stage")).alias("stage"))
              .filter(F.col("stage").isin(*FUNNEL_STAGES)))
    flags = events.groupBy("uid").agg(
        *[F.max((F.col("stage") == F.lit(s)).cast("int")).alias(s) for s in FUNNEL_STAGES])
    return (
        user_snapshot.select("uid").join(flags, "uid", "left")
        .select("uid", *[F.coalesce(F.col(s), F.lit(0)).alias(s) for s in FUNNEL_STAGES])
    )


def attribute_conversions(conversions: DataFrame, touches: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Every distinct conversion with the user's last touch in the ``lookback_days`` before it.

    Both logs are cut into periods of that length, and a touch also stands in the next period.  So a
    running maximum within (user, period) finds it, and a user with very many rows is spread over periods.
    """
    stage = F.lower(F.trim("stage"))
    events = conversions.select("uid", stage.alias("stage"), "event_ts").filter(F.col("stage").isin("regged", "ordered", "paid")).distinct()
    length = lookback_days * 86_400_000_000
    period = lambda ts: F.floor(F.unix_micros(ts) / length)
    touch = F.struct("ts", "touch_id", "action", "channel", "product_code").alias("touch")
    seen = touches.filter(F.col("uid").isNotNull()).select("uid", F.lit(None).cast("string").alias("stage"), F.col("ts").alias("at"), touch)
    seen = seen.withColumn("period", F.explode(F.array(period("at"), period("at") + 1)))
    asked = events.select("uid", "stage", F.col("event_ts").alias("at"), F.lit(None).cast(seen.schema["touch"].dataType).alias("touch"), period("event_ts").alias("period"))
    # A conversion comes before the touches of its own instant.
    order = Window.partitionBy("uid", "period").orderBy("at", F.col("stage").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    last = seen.unionByName(asked).withColumn("last", F.max("touch").over(order)).filter(F.col("stage").isNotNull())
    recent = F.when(F.unix_micros("last.ts") >= F.unix_micros("at") - length, F.col("last"))
    return last.withColumn("last", recent).select(
        "uid", "stage", F.col("at").alias("event_ts"), F.col("last.touch_id").alias("touch_id"), F.col("last.ts").alias("touch_ts"),
        "last.action", "last.channel", "last.product_code")


def daily_new_old_users(visits: DataFrame) -> DataFrame:
    """Per day, the users whose first visit of all falls on it, and the other users that visit."""
    days = visits.filter(F.col("uid").isNotNull()).select("uid", compact_date(utc_date(F.col("ts"))).cast("int").alias("p_date")).distinct()
    new = days.groupBy("uid").agg(F.min("p_date").alias("p_date")).groupBy("p_date").agg(F.count("*").alias("new_users"))
    all_ = days.groupBy("p_date").agg(F.count("*").alias("users"))
    first = F.coalesce("new_users", F.lit(0))
    return all_.join(new, "p_date", "left").select("p_date", first.alias("new_users"), (F.col("users") - first).alias("old_users"))
