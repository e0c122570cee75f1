import math

import numpy as np
import pytest

from conftest import assert_same, data_dir, duck
from propflow.plans import scores as P

CASES = [
    (P.crop_rescale_images, P.CROP_RESCALE_IMAGES_SQL),
    (P.max_pool_images, P.MAX_POOL_IMAGES_SQL),
    (P.fm_score, P.FM_SCORE_SQL),
    (P.cross_layers, P.CROSS_LAYERS_SQL),
    (P.wide_score, P.WIDE_SCORE_SQL),
    (P.dense_score, P.DENSE_SCORE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    path = data_dir(folder)
    assert_same(job(spark, path), duck(path), sql)


def test_fm_identity_and_example(spark):
    from pyspark.sql import functions as F

    from propflow.operators.scoring import fm_score

    df = spark.createDataFrame([([1.0, 2.0],)], "x array<double>")
    w = lambda i: F.lit(1.0)
    v = lambda i, f: F.when(i == 0, F.lit(3.0)).otherwise(F.lit(4.0))
    assert df.select(fm_score(F.col("x"), 0.0, w, v, 1)).first()[0] == pytest.approx(27.0)
    rng = np.random.default_rng(0)
    x = rng.normal(size=7)
    V = np.array([[(((i + 3 * f) % 7) - 3) / 10.0 for f in range(5)] for i in range(7)])
    W = np.array([((i % 5) - 2) / 10.0 for i in range(7)])
    pair = sum(V[i] @ V[j] * x[i] * x[j] for i in range(7) for j in range(i + 1, 7))
    df = spark.createDataFrame([(x.tolist(),)], "x array<double>")
    got = df.select(fm_score(F.col("x"), 0.1, lambda i: ((i % 5) - 2) / 10.0,
                             lambda i, f: (((i + 3 * f) % 7) - 3) / 10.0, 5)).first()[0]
    assert got == pytest.approx(0.1 + W @ x + pair)


def test_cross_example(spark):
    from pyspark.sql import functions as F

    from propflow.operators.scoring import cross_network

    df = spark.createDataFrame([([1.0, 2.0],)], "x array<double>")
    out = cross_network(df, "x", 1, lambda i, l: F.lit(1.0), lambda i, l: F.lit(0.0)).first()["out"]
    assert out == [4.0, 8.0]


def test_pool_and_embed_brute_force(spark):
    from propflow.plans.sequences import apply_token_index

    path = data_dir("sf0.001")
    emb = {r.vec_id: r.embedding for r in duck(path).sql("SELECT vec_id, embedding FROM embeddings").fetchall()
           and spark.read.parquet(f"{path}/embeddings.parquet").collect()}
    dim = max(len(v) for v in emb.values() if v is not None)

    def vec(i):
        v = emb.get(i)
        out = np.zeros(dim)
        if v is not None:
            out[:len(v)] = [0.0 if e is None else e for e in v]
        return out

    ids = {(r.uid, r.col_name): r.ids for r in apply_token_index(spark, path).collect()}
    got = {(r.uid, r.col_name): r.pooled for r in P.pool_embeddings(spark, path).collect()}
    assert set(got) == set(ids)
    for k, arr in ids.items():
        want = np.mean([vec(i) for i in arr], axis=0)
        assert np.allclose(got[k], want, atol=1e-6)
    rows = P.embed_categories(spark, path).collect()
    widths = {r.width for r in rows}
    assert len(widths) == 1
    enc = spark.read.parquet(f"{path}/encoded_users.parquet").collect()
    from propflow.spec import CATEGORICAL_COLUMNS

    ks = [len({r[c] for r in enc if r[c] is not None}) for c in CATEGORICAL_COLUMNS]
    ws = [int(math.floor(math.log1p(k))) + 1 for k in ks]
    assert widths.pop() == sum(ws) + 32
    by_uid = {r.uid: r for r in enc}
    for r in rows[:10]:
        want = np.concatenate([vec(by_uid[r.uid][c])[:w] for c, w in zip(CATEGORICAL_COLUMNS, ws)])
        assert np.allclose(r.vec[:len(want)], want, atol=1e-6)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sequence_interactions_brute_force(spark, folder):
    from collections import Counter

    from propflow.spec import HISTORY_GROUPS, HISTORY_LENGTHS, family_of

    path = data_dir(folder)
    users = spark.read.parquet(f"{path}/user_snapshot.parquet").collect()
    vectors = {r.vec_id: [float(e or 0) for e in r.embedding] for r in spark.read.parquet(f"{path}/embeddings.parquet").collect() if r.embedding is not None}
    dim = max(map(len, vectors.values()))
    lower = {f: Counter() for f in ("hosts", "products")}
    for r in users:
        for c in HISTORY_LENGTHS:
            lower[family_of(c)].update(filter(None, (r[c] or "").lower().split(" ")))
    index = {}
    for f, counts in lower.items():
        size = sum(n > 5 for n in counts.values()) + 100
        index[f] = {t: i for i, (t, _) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0].encode())), 2) if i < size}

    def embedded(r, c):
        tokens = [t for t in (r[c] or "").lower().split(" ") if t][: HISTORY_LENGTHS[c]]
        ids = [index[family_of(c)].get(t, 1) for t in tokens] + [0] * (HISTORY_LENGTHS[c] - len(tokens))
        return np.array([(vectors.get(i, []) + [0.0] * dim)[:dim] for i in ids])

    got = {(r.uid, r.item_col): r.interaction for r in P.sequence_interactions(spark, path).collect()}
    assert got.keys() == {(r.uid, g[0]) for r in users for g in HISTORY_GROUPS}
    for r in users:
        for g in HISTORY_GROUPS:
            assert np.allclose(got[r.uid, g[0]], np.prod([embedded(r, c) for c in g], axis=0).mean(0), atol=1e-9)
