"""Results stay the same when keys and tables outgrow what one task or one broadcast may hold."""

import math
from collections import Counter

from pyspark.sql import functions as F

from propflow.operators import features, vocab
from propflow.session import checked_broadcast


def test_token_ranks_continue_across_ranges(spark):
    rows = [("a", f"t{i:04}", i % 7) for i in range(900)] + [("b", "x", 3), ("b", "y", 3), ("b", "z", 9)]
    counts = spark.createDataFrame(rows, "family string, token string, freq long").repartition(6)
    with_ranks = vocab.rank_tokens(counts, "rank").collect()
    for family in "ab":
        own = sorted((r for r in rows if r[0] == family), key=lambda r: (-r[2], r[1]))
        assert sorted((r["rank"], r["token"]) for r in with_ranks if r["family"] == family) == [(i + 1, r[1]) for i, r in enumerate(own)]


def test_term_weights_of_common_and_other_terms(spark, monkeypatch):
    monkeypatch.setattr(features, "COMMON_TERMS", 2)
    texts = {f"u{i}": ["", *["a"] * (i % 3), *["b", f"c{i % 4}"][: i % 5]] for i in range(20)}
    tokens = spark.createDataFrame([(u, "col", t) for u, t in texts.items()], "uid string, col_name string, tokens array<string>")
    users = Counter(t for words in texts.values() for t in set(words))
    expected = {(u, t): n * math.log(21 / (users[t] + 1)) for u, words in texts.items() for t, n in Counter(words).items()}
    found = features.tf_idf_weights(tokens).collect()
    assert len(found) == len(expected)
    assert all(abs(r["weight"] - expected[r["uid"], r["term"]]) < 1e-9 for r in found)


def test_words_are_found_in_any_part_of_the_vocabulary(spark):
    words = spark.range(600).select(F.concat(F.lit("w"), "id").alias("word"), (F.col("id") + 2).cast("int").alias("token_id"))
    table = vocab.vocabulary_map(words, 600)
    texts = spark.createDataFrame([(i, f"w{i} none w{599 - i}") for i in range(600)] + [(600, None)], "i int, text string")
    for r in texts.select("i", vocab.vectorize(texts, "text", table, 4).alias("ids")).collect():
        assert r["ids"] == ([r["i"] + 2, 1, 601 - r["i"], 0] if r["i"] < 600 else [0] * 4)


def test_few_rows_of_long_values_are_not_broadcast(spark):
    def hinted(df):
        return "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()

    vectors = spark.range(100).select("id", F.array_repeat(F.lit(1.0), 1000).alias("v"), F.lit(None).cast("string").alias("s"))
    assert hinted(checked_broadcast(vectors)) and not hinted(checked_broadcast(vectors, 500_000))
    assert hinted(checked_broadcast(vectors.select("id"), 500_000)) and hinted(checked_broadcast(vectors.limit(0), 1))
