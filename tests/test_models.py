import math

import pytest


def test_mlp_argmax_takes_lowest_class_on_ties(spark):
    from pyspark.ml.linalg import Vectors

    from propflow.operators import mlp as MLP

    df = spark.createDataFrame([(1, 2, Vectors.dense([0.4, 0.4, 0.2]))], ["k", "label", "probability"])
    r = MLP.predictions(df, "k").first()
    assert (r.predicted, r.p_max, r.p_label) == (0, 0.4, 0.2)


def test_wide_deep_gradient_matches_finite_differences():
    import numpy as np

    from propflow.operators import widedeep as WD

    rng = np.random.default_rng(0)
    xw, xd, y = rng.normal(size=(7, 3)), rng.normal(size=(7, 4)), rng.normal(size=7)
    p = WD.init_params(3, 4, seed=1)
    _, g = WD.gradient_sums(p, xw, xd, y)
    for k in ("w1", "b2", "v", "u", "c"):
        flat = p[k].ravel()
        for i in (0, flat.size - 1):
            up = {**p, k: p[k].copy()}
            dn = {**p, k: p[k].copy()}
            up[k].ravel()[i] += 1e-6
            dn[k].ravel()[i] -= 1e-6
            num = (WD.gradient_sums(up, xw, xd, y)[0] - WD.gradient_sums(dn, xw, xd, y)[0]) / 2e-6
            assert g[k].ravel()[i] == pytest.approx(num, rel=1e-4, abs=1e-6)
