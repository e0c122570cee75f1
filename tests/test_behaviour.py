import pytest

from conftest import assert_same, data_dir, duck
from propflow.plans import behaviour as P

CASES = [
    (P.touch_lookback_counts, P.TOUCH_LOOKBACK_COUNTS_SQL),
    (P.touch_recency, P.TOUCH_RECENCY_SQL),
    (P.category_visit_rates, P.CATEGORY_VISIT_RATES_SQL),
    (P.visit_dispersion, P.VISIT_DISPERSION_SQL),
    (P.host_history_sequences, P.HOST_HISTORY_SEQUENCES_SQL),
    (P.insurance_host_sets, P.INSURANCE_HOST_SETS_SQL),
    (P.call_statistics, P.CALL_STATISTICS_SQL),
    (P.call_token_histories, P.CALL_TOKEN_HISTORIES_SQL),
    (P.funnel_labels, P.FUNNEL_LABELS_SQL),
    (P.attach_outputs_by_key, P.ATTACH_OUTPUTS_BY_KEY_SQL),
    (P.attribute_conversions, P.ATTRIBUTE_CONVERSIONS_SQL),
    (P.daily_new_old_users, P.DAILY_NEW_OLD_USERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    path = data_dir(folder)
    assert_same(job(spark, path), duck(path), sql)


def test_lookback_laws(spark):
    from pyspark.sql import functions as F

    df = P.touch_lookback_counts(spark, data_dir("odd"))
    bad = df.filter((F.col("n_30") > F.col("n_60")) | (F.col("n_60") > F.col("n_90"))
                    | (F.col("n_90") > F.col("n_180")) | (F.col("n_180") < 1))
    assert bad.count() == 0


def test_recency_day_before_is_one(spark):
    import datetime as dt

    from propflow.operators.behaviour import touch_recency

    rows = [(1, "u1", dt.datetime(2025, 6, 30, 23, 0, tzinfo=dt.timezone.utc), " Click", "LOAN"),
            (2, "u1", dt.datetime(2025, 6, 1, 0, 0, tzinfo=dt.timezone.utc), "click", "loan"),
            (3, "u2", dt.datetime(2025, 7, 1, 0, 0, tzinfo=dt.timezone.utc), "click", "loan"),
            (4, "u3", dt.datetime(2025, 6, 30, 0, 0, tzinfo=dt.timezone.utc), "retry", "loan")]
    df = spark.createDataFrame(rows, "touch_id long, uid string, ts timestamp, action string, product_line string")
    got = {(r.uid, r.days_since) for r in touch_recency(df).collect()}
    assert got == {("u1", 1)}


def test_days_are_utc_in_any_session(spark):
    path = data_dir("odd")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for job, sql in CASES:
            if "ts" not in "".join(job(spark, path).columns):  # instants are shown in the session's own zone
                assert_same(job(spark, path), duck(path), sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
