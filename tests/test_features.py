import math
import struct

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, data_dir, duck
from propflow.plans import features as P

CASES = [
    (P.clean_wide_snapshot, P.CLEAN_WIDE_SNAPSHOT_SQL),
    (P.route_token_families, P.ROUTE_TOKEN_FAMILIES_SQL),
    (P.parse_numeric_vectors, P.PARSE_NUMERIC_VECTORS_SQL),
    (P.parse_label_vectors, P.PARSE_LABEL_VECTORS_SQL),
    (P.explode_tokens, P.EXPLODE_TOKENS_SQL),
    (P.non_null_counts, P.NON_NULL_COUNTS_SQL),
    (P.threshold_classes, P.THRESHOLD_CLASSES_SQL),
    (P.standardize_numeric, P.STANDARDIZE_NUMERIC_SQL),
    (P.index_categories, P.INDEX_CATEGORIES_SQL),
    (P.tokenize_text, P.TOKENIZE_TEXT_SQL),
    (P.tf_idf_weights, P.TF_IDF_WEIGHTS_SQL),
    (P.impute_median, P.IMPUTE_MEDIAN_SQL),
    (P.one_hot_codes, P.ONE_HOT_CODES_SQL),
    (P.hashed_crosses, P.HASHED_CROSSES_SQL),
    (P.category_cardinalities, P.CATEGORY_CARDINALITIES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    path = data_dir(folder)
    assert_same(job(spark, path), duck(path), sql)


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Reference MurmurHash3 x86 32-bit, written out for the test."""
    c1, c2, h = 0xCC9E2D51, 0x1B873593, seed & 0xFFFFFFFF
    rotl = lambda x, r: ((x << r) | (x >> (32 - r))) & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        k = struct.unpack_from("<I", data, 4 * i)[0]
        k = rotl((k * c1) & 0xFFFFFFFF, 15) * c2 & 0xFFFFFFFF
        h = (rotl(h ^ k, 13) * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[4 * n:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = rotl((k * c1) & 0xFFFFFFFF, 15) * c2 & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_hashed_term_counts_brute_force(spark):
    from collections import Counter

    path = data_dir("odd")
    got = {}
    for r in P.hashed_term_counts(spark, path).collect():
        got[(r.uid, r.col_name, r.bucket)] = r.n
    want = {}
    for r in P.tokenize_text(spark, path).collect():
        for b, n in Counter(murmur3_32(t.encode("utf-8")) % 10000 for t in r.tokens).items():
            want[(r.uid, r.col_name, b)] = float(n)
    assert got == want


def test_approx_cardinalities_within_bound(spark):
    path = data_dir("odd")
    exact = {r.col_name: r.cardinality for r in P.category_cardinalities(spark, path).collect()}
    for r in P.approx_category_cardinalities(spark, path).collect():
        c = exact[r.col_name]
        assert abs(r.estimate - c) <= max(0.05 * c, 1)
        assert r.embed_width == math.floor(math.log1p(round(r.estimate))) + 1


def test_approx_host_reach_within_bound(spark):
    path = data_dir("odd")
    con = duck(path)
    exact = dict(((h, (v, u)) for h, v, u in con.sql(r"""
        WITH v AS (SELECT DISTINCT visit_id, uid, regexp_replace(regexp_replace(lower(regexp_replace(host,
          '^\s+|\s+$', '', 'g')), '^www\.', ''), '\.+$', '') AS host FROM host_visits)
        SELECT host, count(*), count(DISTINCT uid) FROM v GROUP BY host""").fetchall()))
    got = P.approx_host_reach(spark, path).collect()
    assert len(got) == len(exact)
    for r in got:
        v, u = exact[r.host]
        assert r.visits == v
        assert abs(r.users - u) <= max(0.05 * u, 1)


def test_impute_median_approx_rank_bound(spark):
    from propflow.operators.features import approx_medians, exact_lower_medians
    from propflow.sources.tables import read_table

    snap = read_table(spark, data_dir("sf0.01"), "user_snapshot")
    approx = approx_medians(snap)
    exact = exact_lower_medians(snap)
    for c, m in approx.items():
        vals = [r[0] for r in snap.select(c).collect() if r[0] is not None and not math.isnan(r[0]) and r[0] != 0]
        n = len(vals)
        assert m in vals
        assert sum(v < m for v in vals) <= n / 2 + 0.001 * n
        assert sum(v > m for v in vals) <= n / 2 + 0.001 * n
        s = sorted(vals)
        assert exact[c] == s[(n + 1) // 2 - 1]


def test_exact_median_refinement_path(spark):
    """Forces the approximate-quantile narrowing by allowing only tiny exact rankings."""
    from propflow.operators.features import exact_lower_medians

    rows = [(float(v),) for v in [5, 1, 1, 1, 2, 3, 8, 13, 21, 0, 2, 9, 4, 4, 7] * 7]
    df = spark.createDataFrame(rows, "x double")
    vals = sorted(r[0] for r in rows if r[0] != 0)
    got = exact_lower_medians(df, ["x"], small=3, accuracy=10)
    assert got["x"] == vals[(len(vals) + 1) // 2 - 1]


def test_edge_cases_small(spark):
    from propflow.operators.features import exact_lower_medians, index_categories

    df = spark.createDataFrame([("a", 0.0), ("b", 2.0), ("c", 4.0), ("d", 6.0), ("e", 8.0)], "uid string, x double")
    assert exact_lower_medians(df, ["x"])["x"] == 4.0
    cats = spark.createDataFrame([("1", "x"), ("2", "y"), ("3", "y"), ("4", None), ("5", "x")], "uid string, c string")
    got = {r.uid: (r.idx, r.width) for r in index_categories(cats, ["c"]).collect()}
    assert got == {"1": (0, 3), "2": (1, 3), "3": (1, 3), "4": (2, 3), "5": (0, 3)}


def test_parse_label_rejects_junk(spark):
    from propflow.operators.prep import parse_label_vectors

    df = spark.createDataFrame([("u", "[1 x 0]")], "uid string, label string")
    with pytest.raises(Exception):
        parse_label_vectors(df).collect()


def test_parse_numeric_example(spark):
    from propflow.operators.prep import parse_numeric_vectors

    df = spark.createDataFrame([("u", "[ 1. 2.5e+00\n nan x]"), ("v", "[1 2 3 4 5]")], "uid string, numerical_features string")
    got = {r.uid: r.features for r in parse_numeric_vectors(df).collect()}
    assert got["u"] == [1.0, 2.5, 0.0, 0.0, 0.0]
