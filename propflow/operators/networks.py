"""Conversion networks over token ids, category codes and numbers, trained data-parallel on Spark.

A network embeds a user's token columns (mean over all padded positions) and category codes and
joins them with the numbers to one vector.  Aligned token columns, such as products and their dates, may
add the mean of their position-wise products.  The parts of a network read that vector: a factorization
machine or a stack of factorization layers, a dense tower, cross layers, and a linear part over one-hot
slots.  Three sigmoid heads follow.

Each epoch is one Spark job.  Every worker passes its rows through Adam in mini-batches, starting from
the common state, and the states are averaged by row count, chunk by chunk, on the executors.  The
driver holds one state; its size depends on the vocabularies and layers, not on the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_ROWS = 128
# More workers than this would make the exchange of states dearer than the training.
MOST_WORKERS, ROWS_PER_WORKER = 128, 50_000
CHUNK = 1 << 16
# Weights that an Adam step changes at once, few enough to stay in a core's cache.
STEP_VALUES = 1 << 14
# Every so many steps, Adam's averages below this size become 0.  Those of units no longer in use would shrink to subnormal
# numbers, which processors are slow to compute with.
CLEARED_STEPS, LEAST_AVERAGE = 128, 1e-25
WIDE_L2 = 1e-4


@dataclass(frozen=True)
class Inputs:
    """``sequences``: (family, length) per token column; ``families``: (ids, width) per family;
    ``codes``: (values, width) per category; ``numbers`` and ``slots``: how many numbers and one-hot slots;
    ``aligned``: places in ``sequences`` of two columns of one family and length whose positions belong together."""

    sequences: tuple[tuple[str, int], ...]
    families: dict[str, tuple[int, int]]
    codes: tuple[tuple[int, int], ...]
    numbers: int
    slots: int = 0
    aligned: tuple[tuple[int, int], ...] = ()


@dataclass(frozen=True)
class Design:
    """The parts of a network.  With ``joined`` the heads read the parts' last vectors, else the sum of their logits.

    ``stack`` names the units of factorization layers with ``factors`` factors each; it needs ``joined``.
    ``focal`` is (alpha, gamma) of a focal loss; without it the loss is cross-entropy.  ``dropout`` is the share
    of the tower's hidden values that each training batch leaves out.
    """

    factors: int = 0
    stack: tuple[int, ...] = ()
    tower: tuple[int, ...] = ()
    crosses: int = 0
    wide: bool = False
    joined: bool = False
    focal: tuple[float, float] | None = None
    dropout: float = 0.0


def _sum_rows(ids: np.ndarray, grad: np.ndarray, place: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The gradient of each embedding row that a batch uses; ``place`` has each id's row of ``grad`` if they are not in step."""
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    at = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    return ids[at], np.add.reduceat(grad[order if place is None else place[order]], at)


def _interactions(x: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The factor sums, and per row the summed products of all pairs of inputs, weighted by their factors."""
    sums = x @ v
    return sums, ((sums**2).sum(1) - (x * x) @ (v**2).sum(1)) / 2


def _interactions_back(x: np.ndarray, v: np.ndarray, sums: np.ndarray, top: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the factors and of the inputs; ``top`` is a column."""
    return x.T @ (top * sums) - v * ((x * x).T @ top), top * (sums @ v.T - x * (v**2).sum(1))


class Network:
    def __init__(self, inputs: Inputs, design: Design):
        self.inputs, self.design = inputs, design
        pooled = [inputs.families[f][1] for f, _ in inputs.sequences]
        self.widths = [*pooled, *(w for _, w in inputs.codes), *(pooled[a] for a, _ in inputs.aligned), inputs.numbers]
        self.starts = np.cumsum([0, *(n for _, n in inputs.sequences)])

    def weights(self, seed: int = 42) -> dict[str, np.ndarray]:
        rng, d, n = np.random.default_rng(seed), self.design, sum(self.widths)
        glorot = lambda i, o: rng.uniform(-1, 1, (i, o)) * np.sqrt(6 / (i + o))
        p = {f"family:{f}": rng.normal(0, 0.05, size) for f, size in self.inputs.families.items()}
        p |= {f"code:{i}": rng.normal(0, 0.05, size) for i, size in enumerate(self.inputs.codes)}
        if d.factors and not d.stack:
            p |= {"fm:w": np.zeros(n), "fm:v": rng.normal(0, 0.05, (n, d.factors))}
        for i, (a, b) in enumerate(zip((n, *d.stack), d.stack)):
            p |= {f"stack:w{i}": glorot(a, b), f"stack:b{i}": np.zeros(b), f"stack:v{i}": rng.normal(0, 0.05, (a, d.factors))}
        for i, (a, b) in enumerate(zip((n, *d.tower), d.tower)):
            p |= {f"tower:w{i}": glorot(a, b), f"tower:b{i}": np.zeros(b)}
        if d.tower and not d.joined:
            p["tower:out"] = glorot(d.tower[-1], 1)[:, 0]
        for i in range(d.crosses):
            p |= {f"cross:w{i}": glorot(n, 1)[:, 0], f"cross:b{i}": np.zeros(n)}
        if d.wide:
            p |= {"wide:slots": np.zeros((self.inputs.slots, 1)), "wide:numbers": np.zeros(self.inputs.numbers)}
        p["heads:w"] = glorot(sum(self._ends()), 3) if d.joined else np.ones((1, 3))
        p["heads:b"] = np.zeros(3)
        return {k: v.astype(np.float32) for k, v in p.items()}

    def _ends(self) -> list[int]:
        """Widths of the last vectors of cross layers, factorization layers and tower."""
        d = self.design
        return [sum(self.widths) if d.crosses else 0, d.stack[-1] if d.stack else 0, d.tower[-1] if d.tower else 0]

    def masks(self, rng: np.random.Generator, rows: int) -> dict[str, list[np.ndarray]]:
        """Random dropout masks of the tower's layers for one batch; what stays is scaled up to the same mean."""
        keep = 1 - self.design.dropout
        return {"masks": [(rng.random((rows, n), np.float32) < keep) / np.float32(keep) for n in self.design.tower]} if keep < 1 else {}

    def _ids(self, x: dict, column: int) -> np.ndarray:
        return x["ids"][:, self.starts[column] : self.starts[column + 1]]

    def _embedded(self, p: dict, x: dict, column: int) -> np.ndarray:
        return p[f"family:{self.inputs.sequences[column][0]}"][self._ids(x, column)]

    def _vector(self, p: dict, x: dict) -> np.ndarray:
        parts = [self._embedded(p, x, i).mean(1) for i in range(len(self.inputs.sequences))]
        parts += [p[f"code:{i}"][x["codes"][:, i]] for i in range(len(self.inputs.codes))]
        parts += [(self._embedded(p, x, a) * self._embedded(p, x, b)).mean(1) for a, b in self.inputs.aligned]
        return np.concatenate([*parts, x["numbers"]], axis=1)

    def forward(self, p: dict, x: dict) -> tuple[np.ndarray, dict]:
        """The three probabilities per row, and what the gradient needs."""
        d, v = self.design, self._vector(p, x)
        kept: dict = {"v": v}
        logit, last = np.zeros(len(v), v.dtype), []
        if d.factors and not d.stack:
            kept["fm"], pairs = _interactions(v, p["fm:v"])
            logit = logit + v @ p["fm:w"] + pairs
        if d.crosses:
            kept["cross"] = [v]
            for i in range(d.crosses):
                c = kept["cross"][-1]
                kept["cross"].append(v * (c @ p[f"cross:w{i}"])[:, None] + p[f"cross:b{i}"] + c)
            last.append(kept["cross"][-1])
        if d.stack:
            kept["stack"], kept["sums"] = [v], []
            for i in range(len(d.stack)):
                h = kept["stack"][-1]
                sums, pairs = _interactions(h, p[f"stack:v{i}"])
                kept["sums"].append(sums)
                kept["stack"].append(np.maximum(h @ p[f"stack:w{i}"] + pairs[:, None] + p[f"stack:b{i}"], 0))
            last.append(kept["stack"][-1])
        if d.tower:
            kept["tower"] = [v]
            for i in range(len(d.tower)):
                hidden = np.maximum(kept["tower"][-1] @ p[f"tower:w{i}"] + p[f"tower:b{i}"], 0)
                kept["tower"].append(hidden * x["masks"][i] if "masks" in x else hidden)
            last.append(kept["tower"][-1])
            if not d.joined:
                logit = logit + last[-1] @ p["tower:out"]
        if d.wide:
            logit = logit + p["wide:slots"][x["slots"], 0].sum(1) + x["numbers"] @ p["wide:numbers"]
        kept["top"] = np.concatenate(last, axis=1) if d.joined else logit[:, None]
        z = np.clip(kept["top"] @ p["heads:w"] + p["heads:b"], -30, 30)
        return 1 / (1 + np.exp(-z)), kept

    def gradient(self, p: dict, x: dict) -> tuple[float, dict]:
        """The batch's mean loss per row, without penalty, and its gradient; tables give (rows, gradient of these rows)."""
        d, (prob, kept) = self.design, self.forward(p, x)
        v, g, n = kept["v"], {}, len(prob)
        dz = self._slope(prob, x["labels"]) / n
        g["heads:w"], g["heads:b"] = kept["top"].T @ dz, dz.sum(0)
        top, dv = dz @ p["heads:w"].T, np.zeros_like(v)
        crossed, stacked, towered = np.split(top, np.cumsum(self._ends())[:-1], axis=1) if d.joined else (top, top, top)
        if d.factors and not d.stack:
            g["fm:w"] = v.T @ top[:, 0]
            g["fm:v"], dx = _interactions_back(v, p["fm:v"], kept["fm"], top)
            dv += dx + top * p["fm:w"]
        if d.stack:
            dh = stacked
            for i in reversed(range(len(d.stack))):
                dh, h = dh * (kept["stack"][i + 1] > 0), kept["stack"][i]
                g[f"stack:w{i}"], g[f"stack:b{i}"] = h.T @ dh, dh.sum(0)
                g[f"stack:v{i}"], dx = _interactions_back(h, p[f"stack:v{i}"], kept["sums"][i], dh.sum(1, keepdims=True))
                dh = dh @ p[f"stack:w{i}"].T + dx
            dv += dh
        if d.crosses:
            dc = crossed
            for i in reversed(range(d.crosses)):
                c, w = kept["cross"][i], p[f"cross:w{i}"]
                ds = (dc * v).sum(1)
                g[f"cross:b{i}"], g[f"cross:w{i}"] = dc.sum(0), c.T @ ds
                dv += dc * (c @ w)[:, None]
                dc = dc + ds[:, None] * w
            dv += dc
        if d.tower:
            if d.joined:
                dh = towered
            else:
                g["tower:out"] = kept["tower"][-1].T @ top[:, 0]
                dh = top * p["tower:out"]
            for i in reversed(range(len(d.tower))):
                dh = dh * (kept["tower"][i + 1] > 0) * (x["masks"][i] if "masks" in x else 1)
                g[f"tower:w{i}"], g[f"tower:b{i}"] = kept["tower"][i].T @ dh, dh.sum(0)
                dh = dh @ p[f"tower:w{i}"].T
            dv += dh
        if d.wide:
            rows, grad = _sum_rows(x["slots"].ravel(), np.repeat(top, x["slots"].shape[1], axis=0))
            g["wide:slots"] = rows, grad + 2 * WIDE_L2 * p["wide:slots"][rows]
            g["wide:numbers"] = x["numbers"].T @ top[:, 0] + 2 * WIDE_L2 * p["wide:numbers"]
        parts, used, n_seq, n_codes = np.split(dv, np.cumsum(self.widths)[:-1], axis=1), {}, len(self.inputs.sequences), len(self.inputs.codes)

        def spread(column: int, grad: np.ndarray) -> None:
            """Add the gradient of a token column, by position or the same for all positions of a user."""
            family, length = self.inputs.sequences[column]
            used.setdefault(family, []).append((self._ids(x, column).ravel(), (grad / length).reshape(-1, grad.shape[-1])))

        for i, part in enumerate(parts[:n_seq]):
            spread(i, part)
        for (a, b), part in zip(self.inputs.aligned, parts[n_seq + n_codes : -1]):
            spread(a, part[:, None] * self._embedded(p, x, b))
            spread(b, part[:, None] * self._embedded(p, x, a))
        for family, uses in used.items():
            times = np.concatenate([np.full(len(grad), len(ids) // len(grad)) for ids, grad in uses])
            g[f"family:{family}"] = _sum_rows(*(np.concatenate(u) for u in zip(*uses)), np.repeat(np.arange(len(times)), times))
        for i, part in enumerate(parts[n_seq : n_seq + n_codes]):
            g[f"code:{i}"] = _sum_rows(x["codes"][:, i], part)
        return self.loss(prob, x["labels"]) / n, g

    def _terms(self, prob: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Per cell the probability of the true flag and the weight of its logarithm, and gamma."""
        alpha, gamma = self.design.focal or (None, 0.0)
        true = np.clip(np.where(labels == 1, prob, 1 - prob), 1e-7, 1 - 1e-7)
        return true, (1.0 if alpha is None else np.where(labels == 1, alpha, 1 - alpha)) * (1 - true) ** gamma, gamma

    def loss(self, prob: np.ndarray, labels: np.ndarray) -> float:
        """Cross-entropy or focal loss summed over rows and heads."""
        true, weight, _ = self._terms(prob.astype(float), labels)
        return float(-(weight * np.log(true)).sum())

    def _slope(self, prob: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """The derivative of the loss by the heads' logits."""
        true, weight, gamma = self._terms(prob, labels)
        return ((1 - 2 * labels) * weight * (1 - true - gamma * true * np.log(true))).astype(prob.dtype)


def _step(p: dict, first: dict, second: dict, g: dict, step: int, rate: float) -> None:
    """One Adam step in place; of embedding tables only the rows that the batch used change."""
    def move(w: np.ndarray, m: np.ndarray, s: np.ndarray, grad: np.ndarray) -> None:
        m *= 0.9
        m += 0.1 * grad
        square = 0.001 * grad
        square *= grad
        s *= 0.999
        s += square
        change, size = m / (1 - 0.9**step), s / (1 - 0.999**step)
        change *= rate
        np.sqrt(size, out=size)
        size += 1e-7
        change /= size
        w -= change
        if step % CLEARED_STEPS == 0:
            for x in (m, s):
                x[np.abs(x) < LEAST_AVERAGE] = 0

    for k, grad in g.items():
        state = p[k], first[k], second[k]
        if isinstance(grad, tuple):
            rows, grad = grad
            used = [x[rows] for x in state]
            move(*used, grad)
            for x, new in zip(state, used):
                x[rows] = new
            continue
        flat = [x.reshape(-1) for x in (*state, grad)]
        for i in range(0, grad.size, STEP_VALUES):
            move(*(x[i : i + STEP_VALUES] for x in flat))


def _flat(*states: dict) -> np.ndarray:
    return np.concatenate([s[k].ravel() for s in states for k in s])


def _shaped(flat: np.ndarray, like: dict) -> list[dict]:
    """The states that ``_flat`` joined, each with the names and shapes of ``like``; copies, free to change."""
    out, at = [], 0
    while at < len(flat):
        out.append({})
        for k, v in like.items():
            out[-1][k] = flat[at : at + v.size].reshape(v.shape).copy()
            at += v.size
    return out


def _arrays(pdf: pd.DataFrame) -> dict[str, np.ndarray]:
    kinds = {"ids": np.int64, "codes": np.int64, "slots": np.int64, "numbers": np.float32, "labels": np.float32}
    return {k: np.stack(pdf[k].to_numpy()).astype(t) for k, t in kinds.items() if k in pdf}


def fit(rows: DataFrame, network: Network, epochs: int = 100, patience: int = 5, rate: float = 0.002, seed: int = 42, batch_rows: int = BATCH_ROWS,
        plateau: int = 2, floor: float = 0.001) -> tuple[dict, list[tuple[int, float, float, float]]]:
    """Train on the rows whose ``holdout`` is false and stop when the loss of the others no longer falls.

    ``rows`` must be a stored table, as every epoch reads it.  Returns the weights with the least
    held-out loss and ``(epoch, training loss, held-out loss, rate)`` per epoch, losses per row and for the
    weights that the epoch started from or passed through.  After every ``plateau`` epochs without a lower
    held-out loss, the rate is multiplied by 0.4, but stays at ``floor`` or above.
    """
    spark = rows.sparkSession
    data = rows.coalesce(max(1, min(MOST_WORKERS, -(-rows.count() // ROWS_PER_WORKER))))
    like = network.weights(seed)
    zero = {k: np.zeros_like(v) for k, v in like.items()}
    state, steps, best, history, floor = _flat(like, zero, zero), 0, like, [], min(floor, rate)
    for epoch in range(epochs + 1):
        sent = spark.sparkContext.broadcast((state, steps, rate))

        def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            flat, step, now = sent.value
            start, *_ = _shaped(flat[: len(flat) // 3], like)
            p, first, second = _shaped(flat, like)
            seen, loss, held, held_loss = 0, 0.0, 0, 0.0
            rng = np.random.default_rng(seed + epoch)
            for pdf in batches:
                out = pdf[pdf["holdout"]]
                if len(out):
                    x = _arrays(out)
                    held, held_loss = held + len(out), held_loss + network.loss(network.forward(start, x)[0], x["labels"])
                own = pdf[~pdf["holdout"]]
                if not len(own):
                    continue
                x, order = _arrays(own), rng.permutation(len(own))
                for at in range(0, len(own), batch_rows):
                    batch = {k: v[order[at : at + batch_rows]] for k, v in x.items()}
                    batch |= network.masks(rng, len(batch["labels"]))
                    step += 1
                    value, g = network.gradient(p, batch)
                    _step(p, first, second, g, step, now)
                    seen, loss = seen + len(batch["labels"]), loss + value * len(batch["labels"])
            flat = _flat(p, first, second)
            for i in range(0, len(flat), CHUNK):
                yield pd.DataFrame({"chunk": [i // CHUNK], "rows": [seen], "loss": [loss], "held": [held], "held_loss": [held_loss],
                                    "steps": [step], "part": [flat[i : i + CHUNK].tobytes()]})

        def average(parts: pd.DataFrame) -> pd.DataFrame:
            n = parts["rows"].sum()
            mean = sum(np.frombuffer(b, np.float32) * (r / max(n, 1)) for b, r in zip(parts["part"], parts["rows"]))
            total = parts[["rows", "loss", "held", "held_loss"]].sum()
            return pd.DataFrame({"chunk": parts["chunk"][:1], **{k: [v] for k, v in total.items()}, "steps": [parts["steps"].max()], "part": [mean.astype(np.float32).tobytes()]})

        schema = "chunk int, rows long, loss double, held long, held_loss double, steps long, part binary"
        done = sorted(data.mapInPandas(work, schema).groupBy("chunk").applyInPandas(average, schema).collect(), key=lambda r: r["chunk"])
        sent.destroy()
        if not done or not done[0]["rows"]:
            break
        held_loss = done[0]["held_loss"] / max(done[0]["held"], 1)
        history.append((epoch, done[0]["loss"] / done[0]["rows"], held_loss, rate))
        least = min(range(len(history)), key=lambda i: history[i][2])
        if least == epoch:
            best = _shaped(state[: len(state) // 3], like)[0]
        if epoch - least >= patience:
            break
        if epoch > least and (epoch - least) % plateau == 0:
            rate = max(0.4 * rate, floor)
        state, steps = np.concatenate([np.frombuffer(r["part"], np.float32) for r in done]), done[0]["steps"]
    return best, history


def predict(rows: DataFrame, network: Network, weights: dict, names: list[str]) -> DataFrame:
    """``uid``, the flags as ``y_NAME`` if ``rows`` has ``labels``, and the probabilities as ``p_NAME``."""
    sent = rows.sparkSession.sparkContext.broadcast(weights)
    flags = [f"y_{n}" for n in names] if "labels" in rows.columns else []

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                x = _arrays(pdf)
                prob = network.forward(sent.value, x)[0].astype(float)
                yield pd.DataFrame({"uid": pdf["uid"].to_numpy(), **{y: x["labels"][:, i].astype(int) for i, y in enumerate(flags)},
                                    **{f"p_{n}": prob[:, i] for i, n in enumerate(names)}})

    return rows.mapInPandas(run, ", ".join(["uid string", *(f"{y} int" for y in flags), *(f"p_{n} double" for n in names)]))


def pack_arrays(df: DataFrame, width: int, col: str, kind: str):
    """``col`` with exactly ``width`` entries, short and missing arrays filled with zeros."""
    values = F.concat(F.coalesce(F.col(col), F.array().cast(f"array<{kind}>")), F.array_repeat(F.lit(0).cast(kind), width))
    return df.withColumn(col, F.slice(values, 1, width))
