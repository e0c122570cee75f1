"""A wide-and-deep regressor with a main and an auxiliary output, trained data-parallel on Spark.

Network: the deep inputs pass two ReLU layers of 30 units; the main output is linear in the wide
inputs joined with the deep path's last layer, the auxiliary output is linear in the deep path
alone.  Loss: ``0.9 * MSE(main) + 0.1 * MSE(aux)``.

Training is full-batch Adam: each step runs one Spark job in which every partition computes
the gradient of its rows in numpy (``mapInPandas``) and emits one partial sum; the driver adds
the partials (one small vector per partition, not rows) and updates the weights, which travel
to the tasks with the next step's function.  The target is scaled by its training mean and
deviation inside the model and scaled back for predictions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIDDEN = 30
MAIN_WEIGHT, AUX_WEIGHT = 0.9, 0.1


def init_params(n_wide: int, n_deep: int, seed: int = 42) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)

    def glorot(i, o):
        return rng.uniform(-1, 1, (i, o)) * np.sqrt(6.0 / (i + o))

    return {"w1": glorot(n_deep, HIDDEN), "b1": np.zeros(HIDDEN), "w2": glorot(HIDDEN, HIDDEN), "b2": np.zeros(HIDDEN),
            "v": np.zeros(n_wide + HIDDEN), "c": np.zeros(1), "u": np.zeros(HIDDEN), "d": np.zeros(1)}


def forward(p: dict, xw: np.ndarray, xd: np.ndarray):
    z1 = xd @ p["w1"] + p["b1"]
    h1 = np.maximum(z1, 0)
    z2 = h1 @ p["w2"] + p["b2"]
    h2 = np.maximum(z2, 0)
    main = np.concatenate([xw, h2], axis=1) @ p["v"] + p["c"][0]
    aux = h2 @ p["u"] + p["d"][0]
    return main, aux, (z1, h1, z2, h2)


def gradient_sums(p: dict, xw: np.ndarray, xd: np.ndarray, y: np.ndarray):
    """Sums over the rows of the loss and its gradient (divide by the row count for the mean)."""
    main, aux, (z1, h1, z2, h2) = forward(p, xw, xd)
    em, ea = main - y, aux - y
    loss = MAIN_WEIGHT * np.sum(em ** 2) + AUX_WEIGHT * np.sum(ea ** 2)
    gm, ga = 2 * MAIN_WEIGHT * em, 2 * AUX_WEIGHT * ea
    g = {"v": np.concatenate([xw, h2], axis=1).T @ gm, "c": np.array([gm.sum()]), "u": h2.T @ ga,
         "d": np.array([ga.sum()])}
    nw = xw.shape[1]
    dh2 = np.outer(gm, p["v"][nw:]) + np.outer(ga, p["u"])
    dz2 = dh2 * (z2 > 0)
    g["w2"], g["b2"] = h1.T @ dz2, dz2.sum(axis=0)
    dz1 = (dz2 @ p["w2"].T) * (z1 > 0)
    g["w1"], g["b1"] = xd.T @ dz1, dz1.sum(axis=0)
    return loss, g


def _flatten(p: dict) -> np.ndarray:
    return np.concatenate([np.ravel(p[k]) for k in sorted(p)])


def _unflatten(flat: np.ndarray, like: dict) -> dict:
    out, i = {}, 0
    for k in sorted(like):
        n = like[k].size
        out[k] = flat[i:i + n].reshape(like[k].shape)
        i += n
    return out


def _arrays(pdf: pd.DataFrame, wide: list[str], deep: list[str]):
    return pdf[wide].to_numpy(np.float64), pdf[deep].to_numpy(np.float64)


def fit(rows: DataFrame, wide: list[str], deep: list[str], target: str = "y", steps: int = 300,
        lr: float = 0.01, seed: int = 42, holdout: str = "holdout") -> dict[str, np.ndarray]:
    """Full-batch Adam over ``rows`` (inputs already standardised, ``target`` already scaled).

    Rows with ``holdout`` true are not trained on; the weights with the least held-out loss
    over all steps are returned (early stopping).  Both output layers start at zero, so step 0
    is the training-mean predictor and the result is never worse than it on the held-out rows.
    """
    params = init_params(len(wide), len(deep), seed)
    n = rows.filter(~F.col(holdout)).count()
    m = {k: np.zeros_like(v) for k, v in params.items()}
    s = {k: np.zeros_like(v) for k, v in params.items()}
    b1, b2, eps = 0.9, 0.999, 1e-8
    data = rows.select(*dict.fromkeys([*wide, *deep, target, holdout]))
    best, best_loss = params, np.inf
    for t in range(1, steps + 2):
        current = params

        def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total, held, gsum = 0.0, 0.0, {k: np.zeros_like(v) for k, v in current.items()}
            for pdf in batches:
                mask = pdf[holdout].to_numpy(bool)
                xw, xd = _arrays(pdf, wide, deep)
                y = pdf[target].to_numpy(np.float64)
                held += gradient_sums(current, xw[mask], xd[mask], y[mask])[0]
                loss, g = gradient_sums(current, xw[~mask], xd[~mask], y[~mask])
                total += loss
                for k in gsum:
                    gsum[k] += g[k]
            yield pd.DataFrame({"loss": [total], "held": [held], "grad": [_flatten(gsum).tolist()]})

        parts = data.mapInPandas(partial, "loss double, held double, grad array<double>").collect()
        held = sum(r.held for r in parts)
        if held < best_loss:
            best, best_loss = current, held
        if t > steps:
            break
        grad = _unflatten(np.sum([np.asarray(r.grad) for r in parts], axis=0) / max(n, 1), params)
        new = {}
        for k in params:
            m[k] = b1 * m[k] + (1 - b1) * grad[k]
            s[k] = b2 * s[k] + (1 - b2) * grad[k] ** 2
            mh, sh = m[k] / (1 - b1 ** t), s[k] / (1 - b2 ** t)
            new[k] = params[k] - lr * mh / (np.sqrt(sh) + eps)
        params = new
    return best


def predict(rows: DataFrame, params: dict, wide: list[str], deep: list[str], keep: list[str],
            scale: tuple[float, float] = (0.0, 1.0)) -> DataFrame:
    """``keep`` columns with ``pred_main`` and ``pred_aux``, scaled back by ``(mean, deviation)``."""
    mean, dev = scale
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*keep).schema.fields)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            xw, xd = _arrays(pdf, wide, deep)
            main, aux, _ = forward(params, xw, xd)
            out = pdf[keep].copy()
            out["pred_main"], out["pred_aux"] = main * dev + mean, aux * dev + mean
            yield out

    return rows.mapInPandas(run, f"{fields}, pred_main double, pred_aux double")


def standardize(df: DataFrame, cols: list[str], stats: dict[str, tuple[float, float]]) -> DataFrame:
    """z-scores with given ``(mean, population deviation)``; a zero deviation leaves the centred value."""
    out = df
    for c in cols:
        mean, dev = stats[c]
        out = out.withColumn(c, (F.col(c) - F.lit(mean)) / F.lit(dev if dev > 0 else 1.0))
    return out


def column_stats(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each column, in one aggregate."""
    row = df.agg(*[F.struct(F.avg(c), F.stddev_pop(c)).alias(c) for c in cols]).first()
    return {c: (float(row[c][0] or 0.0), float(row[c][1] or 0.0)) for c in cols}
