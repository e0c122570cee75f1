import pytest
from pyspark.sql import functions as F

from conftest import assert_same, data_dir, duck
from propflow.plans import evaluation as E
from propflow.plans import sequences as Q

CASES = [
    (Q.frequent_tokens, Q.FREQUENT_TOKENS_SQL),
    (Q.vocabulary_sizes, Q.VOCABULARY_SIZES_SQL),
    (Q.fit_token_index, Q.FIT_TOKEN_INDEX_SQL),
    (Q.apply_token_index, Q.APPLY_TOKEN_INDEX_SQL),
    (Q.vectorize_text, Q.VECTORIZE_TEXT_SQL),
    (E.log_loss, E.LOG_LOSS_SQL),
    (E.focal_loss, E.FOCAL_LOSS_SQL),
    (E.binary_accuracy, E.BINARY_ACCURACY_SQL),
    (E.roc_auc_thresholds, E.ROC_AUC_THRESHOLDS_SQL),
    (E.regression_errors, E.REGRESSION_ERRORS_SQL),
    (E.multiclass_metrics, E.MULTICLASS_METRICS_SQL),
    (E.stratified_split, E.STRATIFIED_SPLIT_SQL),
    (E.stratified_folds, E.STRATIFIED_FOLDS_SQL),
    (E.preview_rows, E.PREVIEW_ROWS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    path = data_dir(folder)
    assert_same(job(spark, path), duck(path), sql)


def test_token_index_edge_case(spark):
    from propflow.operators import vocab

    df = spark.createDataFrame([("1", "b a"), ("2", "A c"), ("3", "c z"), ("4", ""), ("5", "a b c a")],
                               "uid string, model_value string")
    sizes = spark.createDataFrame([("model_value", 0, 100, 6)], "family string, n_frequent long, vocab_size long, embed_width int")
    index = vocab.fit_token_index(df.limit(2), sizes, ["model_value"])
    got = {r.token: r.token_id for r in index.collect()}
    assert got == {"a": 2, "b": 3, "c": 4}
    enc = {r.uid: r.ids for r in vocab.encode_sequences(df, index, ["model_value"], lengths={}).collect()}
    assert enc["3"] == [4, 1, 0]
    assert enc["4"] == [0, 0, 0]
    assert enc["5"] == [2, 3, 4]


def test_split_laws(spark):
    path = data_dir("sf0.01")
    a = E.stratified_split(spark, path)
    b = E.stratified_split(spark, path).repartition(7)
    assert a.count() == a.select("uid").distinct().count()
    assert sorted(a.collect()) == sorted(b.collect())
    f = E.stratified_folds(spark, path)
    sizes = f.groupBy("label", "fold").count().collect()
    by_label = {}
    for r in sizes:
        by_label.setdefault(r.label, []).append(r["count"])
    for counts in by_label.values():
        assert max(counts) - min(counts) <= 1


def test_select_first_straddling_bucket(spark):
    from propflow.operators.splits import select_first

    df = spark.range(5000).select(F.col("id").cast("string").alias("k"), (F.col("id") % 3).alias("s"))
    out = select_first(df, ["k"], ["s"], 7, lambda n: F.floor(n / 4)).filter("selected").groupBy("s").count()
    assert {r.s: r["count"] for r in out.collect()} == {0: 416, 1: 416, 2: 416}


def test_vocabulary_round_trip_same(spark):
    out = Q.vocabulary_round_trip(spark, data_dir("sf0.001"))
    assert out.filter(~F.col("same")).count() == 0
    assert out.count() == 81 * 8


def test_encoded_split_round_trip(spark):
    path = data_dir("sf0.001")
    test_rows = Q.encoded_split_round_trip(spark, path)
    plan = test_rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "split" in plan
    assert test_rows.count() > 0
    enc = Q.encode_sequence_inputs(spark, path)
    assert enc.filter(F.col("split") == "test").count() == test_rows.count()
    n_test = enc.filter(F.col("split") == "test").select("uid").distinct().count()
    assert 0.15 * 40 <= n_test <= 0.25 * 40 + 2
