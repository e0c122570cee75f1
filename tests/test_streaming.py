import pytest
from pyspark.sql import functions as F

from conftest import assert_same, data_dir, duck
from propflow.session import work_path
from propflow.streaming import touches as S


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_equals_batch_sql(spark, folder):
    path = data_dir(folder)
    assert_same(S.stream_touch_daily_counts(spark, path), duck(path), S.STREAM_TOUCH_DAILY_COUNTS_SQL)


def test_restart_neither_loses_nor_recounts(spark):
    path = data_dir("sf0.001")
    out = work_path(spark, "touch-stream-restart")
    first = sorted(S.stream_touch_daily_counts(spark, path, out).collect())
    again = sorted(S.stream_touch_daily_counts(spark, path, out).collect())
    assert first == again


def test_copies_across_batches_count_once(spark, tmp_path):
    # made-up touches: touch 1 is delivered again in a later file, touch 3 arrives with an unset clock
    rows = [
        (1, "u1", "2025-06-01 10:00:00", " Send ", "insure"),
        (2, "u1", "2025-06-01 11:00:00", "send", "INSURE"),
        (3, "u2", "1970-01-01 00:00:00", "click", "loan"),
        (4, None, "2025-06-01 11:00:00", "send", "loan"),
        (5, "u2", "2025-06-02 11:00:00", "retry", "loan"),
    ]
    schema = "touch_id long, uid string, ts string, action string, product_line string"
    src = str(tmp_path / "src")
    df = spark.createDataFrame(rows, schema).selectExpr("touch_id", "uid", "to_timestamp(ts) AS ts", "action",
                                                        "product_line")
    df.filter("touch_id <= 2").coalesce(1).write.parquet(src)
    df.filter("touch_id IN (1, 3)").coalesce(1).write.mode("append").parquet(src)
    out = work_path(spark, "touch-stream-copies")
    got = {(r.uid, r.action, r.product_line, str(r.day)): r.touches
           for r in S.run_daily_touch_counts(spark, src, out, batch_bytes=1).collect()}
    assert got == {("u1", "send", "insure", "2025-06-01"): 2, ("u2", "click", "loan", "1970-01-01"): 1}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_label_stream_equals_batch_sql(spark, folder):
    from propflow.streaming import labels as LS

    path = data_dir(folder)
    assert_same(LS.stream_label_answers(spark, path), duck(path), LS.STREAM_LABEL_ANSWERS_SQL)


def test_label_stream_keeps_latest_across_batches(spark, tmp_path):
    from propflow.streaming import labels as LS

    # made-up answers: the later answer for "a|A" arrives first, the older one in a second file
    schema = "content string, result string, error string, answered_at string, attempt int"
    first = [("a|A", "sports news", None, "2025-06-02 00:00:00", 1), ("b|B", None, "timeout", "2025-06-02 00:00:00", 1)]
    second = [("a|A", "finance", None, "2025-06-01 00:00:00", 1), ("b|B", "finance sports", None, "2025-06-01 00:00:00", 2)]
    src = str(tmp_path / "answers")
    for rows, mode in ((first, "overwrite"), (second, "append")):
        df = spark.createDataFrame(rows, schema).withColumn("answered_at", F.to_timestamp("answered_at"))
        df.coalesce(1).write.mode(mode).parquet(src)
    out = work_path(spark, "label-stream-order")
    got = {r.content: (r.result, r.category) for r in LS.run_label_stream(spark, src, ["sports", "finance"], out, batch_bytes=1).collect()}
    assert got == {"a|A": ("sports news", "sports"), "b|B": ("finance sports", "finance|sports")}
    again = {r.content: (r.result, r.category) for r in LS.run_label_stream(spark, src, ["sports", "finance"], out, batch_bytes=1).collect()}
    assert again == got


def test_small_files_share_a_batch(spark, tmp_path):
    # made-up touches in six files: a batch for each file would repeat the fixed work of a batch six times
    src, out = str(tmp_path / "many"), work_path(spark, "touch-stream-many")
    rows = spark.range(60).selectExpr("id % 50 AS touch_id", "'u1' AS uid", "timestamp'2025-06-01 10:00:00' AS ts", "'send' AS action", "'loan' AS product_line")
    rows.repartition(6).write.parquet(src)
    assert [r.touches for r in S.run_daily_touch_counts(spark, src, out).collect()] == [50]
    assert {r.batch for r in spark.read.parquet(f"{out}/updates").collect()} == {0}
