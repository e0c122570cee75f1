import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from conftest import data_dir
from propflow.operators import networks as N
from propflow.plans import networks as P
from propflow.session import work_path
from propflow.spec import CATEGORICAL_COLUMNS

INPUTS = N.Inputs((("a", 2), ("a", 3), ("b", 1)), {"a": (6, 3), "b": (4, 2)}, ((3, 2), (5, 2)), 4, 20)
ALIGNED = N.Inputs((("a", 2), ("a", 2), ("a", 1), ("b", 1)), INPUTS.families, INPUTS.codes, 4, 20, ((0, 1),))
DESIGNS = {
    "factorization machine": N.Design(factors=3),
    "wide and deep": N.Design(tower=(6, 4), wide=True),
    "both on shared embeddings": N.Design(factors=3, tower=(6, 4)),
    "cross layers": N.Design(crosses=3, tower=(6, 4), joined=True),
    "dropout": N.Design(tower=(6, 4), dropout=0.4),
    "factorization layers": N.Design(factors=2, stack=(5, 3), tower=(6, 4), joined=True, focal=(0.3, 3.0)),
}


def batch(n, seed=0):
    r = np.random.default_rng(seed)
    x = {"ids": np.concatenate([r.integers(0, 6, (n, 5)), r.integers(0, 4, (n, 1))], axis=1), "codes": np.stack([r.integers(0, 3, n), r.integers(0, 5, n)], axis=1),
         "slots": r.integers(0, 20, (n, 3)), "numbers": r.normal(size=(n, 4))}
    x["labels"] = np.stack([x["codes"][:, 0] == 1, x["ids"][:, 5] > 1, x["numbers"][:, 0] > 0], axis=1).astype(float)
    return x


@pytest.mark.parametrize("design", DESIGNS.values(), ids=DESIGNS)
def test_gradient_matches_finite_differences(design):
    network, x = N.Network(ALIGNED if design.stack else INPUTS, design), batch(9)
    r = np.random.default_rng(1)
    x |= network.masks(r, 9)
    p = {k: r.normal(0, 0.4, v.shape) for k, v in network.weights().items()}
    _, g = network.gradient(p, x)
    assert g.keys() == p.keys()
    for k, v in p.items():
        full = np.zeros_like(v)
        rows, values = g[k] if isinstance(g[k], tuple) else (slice(None), g[k])
        full[rows] = values
        if k.startswith("wide:"):
            used = np.isin(np.arange(len(v)), x["slots"]) if k == "wide:slots" else np.ones(len(v), bool)
            full[used] -= 2 * N.WIDE_L2 * v[used]
        for i in r.choice(v.size, min(6, v.size), replace=False):
            loss = []
            for step in (1e-5, -1e-5):
                moved = {**p, k: v.copy()}
                moved[k].ravel()[i] += step
                loss.append(network.gradient(moved, x)[0])
            assert full.ravel()[i] == pytest.approx((loss[0] - loss[1]) / 2e-5, rel=1e-3, abs=1e-6)


def test_aligned_columns_add_the_mean_of_their_products():
    network, x = N.Network(ALIGNED, N.Design(factors=2)), batch(4)
    p = network.weights()
    a, b = (p["family:a"][x["ids"][:, i : i + 2]] for i in (0, 2))
    expected = np.stack([(a[row] * b[row]).sum(0) / 2 for row in range(4)])
    assert np.allclose(network._vector(p, x)[:, -4 - 3 : -4], expected)


def test_workers_learn_a_planted_signal_together(spark, monkeypatch):
    monkeypatch.setattr(N, "ROWS_PER_WORKER", 500)
    x = batch(2000)
    rows = [(str(i), i % 5 == 0, *(x[k][i].tolist() for k in ("ids", "codes", "numbers", "labels"))) for i in range(2000)]
    path = work_path(spark, "planted")
    spark.createDataFrame(rows, "uid string, holdout boolean, ids array<int>, codes array<int>, numbers array<double>, labels array<double>").repartition(4).write.parquet(path)
    network = N.Network(INPUTS, N.Design(crosses=2, tower=(32, 16), joined=True))
    data = spark.read.parquet(path)
    weights, history = N.fit(data, network, epochs=12, rate=0.01)
    assert min(h[2] for h in history) < 0.4 * history[0][2]
    found = N.predict(data.filter("holdout"), network, weights, ["a", "b", "c"]).toPandas()
    assert len(found) == 400
    rates = [h[3] for h in N.fit(data, N.Network(INPUTS, N.Design(factors=2)), epochs=14, patience=12, rate=0.5, floor=0.01)[1]]
    assert rates[0] == 0.5 and min(rates) < 0.5 and all(b == a or b == max(0.4 * a, 0.01) for a, b in zip(rates, rates[1:]))
    assert all(((found[f"p_{c}"] > 0.5) == (found[f"y_{c}"] == 1)).mean() > 0.9 for c in "abc")


@pytest.mark.parametrize("job, folder", [(P.train_fm_heads, "sf0.01"), (P.train_wide_deep, "odd"), (P.train_stacked_deepfm, "sf0.01")])
def test_jobs_score_the_test_users_and_save_their_results(spark, job, folder):
    out = work_path(spark, "network-test")
    found = job(spark, data_dir(folder), out)
    assert found.columns == ["uid", "p_regged", "p_ordered", "p_paid"]
    rows = found.collect()
    users = spark.read.parquet(f"{data_dir(folder)}/encoded_users.parquet").count()
    assert 0.1 * users <= len({r.uid for r in rows}) == len(rows) <= 0.3 * users
    assert all(0 <= p <= 1 for r in rows for p in r[1:])
    assert spark.read.parquet(f"{out}/model/weights").count() and spark.read.parquet(f"{out}/history").count()
    assert {r["head"] for r in spark.read.parquet(f"{out}/metrics").collect()} == {"regged", "ordered", "paid", "all"}


def test_saved_network_scores_alike(spark):
    out = work_path(spark, "saved-network")
    tested = {r.uid: tuple(r)[1:] for r in P.train_network(spark, data_dir("odd"), N.Design(factors=3, tower=(8,), wide=True), "small", out, epochs=2).collect()}
    found = {r.uid: tuple(r)[1:] for r in P.score_with_network(spark, data_dir("odd"), out).collect()}
    users = spark.read.parquet(f"{data_dir('odd')}/encoded_users.parquet")
    assert found.keys() == {r.uid for r in users.select("uid").collect()}
    assert all(found[u] == pytest.approx(p, abs=1e-6) for u, p in tested.items())
    changed = work_path(spark, "changed")  # made up: one user with unseen codes and tokens, and another label
    users.limit(1).withColumns({"sex": F.lit(900), "label": F.lit("[1 1 1]"), "keypress_30": F.lit("never-seen")}).write.parquet(f"{changed}/encoded_users.parquet")
    assert all(0 <= p <= 1 for p in tuple(P.score_with_network(spark, changed, out).first())[1:])
    with pytest.raises(AnalysisException):
        P.score_with_network(spark, data_dir("odd"), work_path(spark, "absent"))


def test_gradient_rows_are_summed_without_a_copy_per_position():
    from propflow.operators.networks import _sum_rows

    ids, grad = np.array([3, 1, 3, 3, 0, 1]), np.array([[1.0, 2.0], [10.0, 20.0]])
    rows, sums = _sum_rows(ids, grad, np.repeat([0, 1], 3))
    assert rows.tolist() == [0, 1, 3] and sums.tolist() == [[10, 20], [11, 22], [12, 24]]


def test_averages_of_unused_units_do_not_become_subnormal():
    weights, first, second = ({"w": np.full(4, x, np.float32)} for x in (0.5, 1e-3, 1e-6))
    for step in range(1, 1001):
        N._step(weights, first, second, {"w": np.zeros(4, np.float32)}, step, 0.002)
    assert not first["w"].any() and np.all(second["w"] > 1e-7)


@pytest.mark.parametrize("crosses", [False, True])
def test_codes_of_all_users_are_not_broadcast(spark, crosses):
    users = spark.range(5).select(F.col("id").cast("string").alias("uid"), *[F.lit(1).alias(c) for c in CATEGORICAL_COLUMNS])
    joined = users.select("uid").join(P._coded(users, [3] * len(CATEGORICAL_COLUMNS), crosses), "uid")
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString() and joined.count() == 5
