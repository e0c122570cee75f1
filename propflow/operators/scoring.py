"""Scoring with given weights: factorization machines, cross layers, wide and dense parts,
embedding pooling and image preprocessing.

Short vectors use Spark's array higher-order functions (no Python); dense layers with
weight matrices use numpy on Arrow batches, with the weights shipped once per task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checked_broadcast


def as_doubles(col: Column) -> Column:
    """An array as doubles with null elements as 0."""
    return F.transform(col, lambda v: F.coalesce(v.cast("double"), F.lit(0.0)))


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda a, b: a + b)


def weighted_sum(x: Column, weight) -> Column:
    """``sum_i x_i * weight(i)`` where ``weight`` maps the index column to a double column."""
    return _sum(F.transform(x, lambda v, i: v * weight(i)))


def fm_score(x: Column, bias: float, w, v, factors: int) -> Column:
    """``b + sum w_i x_i + 1/2 sum_f [(sum_i v_if x_i)^2 - sum_i v_if^2 x_i^2]`` in linear time.

    ``w(i)`` and ``v(i, f)`` give the weights of element i as columns.
    """
    def factor_term(f: int) -> Column:
        s = weighted_sum(x, lambda i: v(i, f))
        q = _sum(F.transform(x, lambda e, i: e * e * v(i, f) * v(i, f)))
        return s * s - q

    inter = F.lit(0.0)
    for f in range(factors):
        inter = inter + factor_term(f)
    return F.lit(bias) + weighted_sum(x, w) + F.lit(0.5) * inter


def cross_network(df: DataFrame, x0: str, layers: int, w, b, out: str = "out") -> DataFrame:
    """Deep-and-cross layers ``x_(l+1) = x0 * (x_l . w_l) + b_l + x_l``; ``w(i, l)`` and ``b(i, l)`` are columns.

    Each layer is its own projection and its dot product is spread with ``array_repeat``, so the
    scalar is computed once per row and layer instead of once per element.
    """
    cur = df.withColumn(out, F.col(x0))
    for layer in range(layers):
        dot = weighted_sum(F.col(out), lambda i: w(i, layer))
        scaled = F.zip_with(F.col(x0), F.array_repeat(dot, F.size(x0)), lambda a, d: a * d)
        nxt = F.zip_with(scaled, F.col(out), lambda s_, c: s_ + c)
        cur = cur.withColumn(out, F.transform(nxt, lambda e, i: e + b(i, layer)))
    return cur


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def dense_forward(df: DataFrame, col: str, layers, keep=(), out_hidden: str = "hidden", out: str = "output") -> DataFrame:
    """Run a small dense network on an array column with numpy on Arrow batches.

    ``layers`` is a list of ``(W, b, activation)`` with W of shape (inputs, units) and activation
    in ``relu``, ``leaky_relu``, ``sigmoid``, ``softmax`` or ``linear``.  Inputs shorter than W's
    rows are zero-padded.  Returns ``keep`` columns, the last hidden layer and the final output.
    """
    layers = [(np.asarray(W, dtype=np.float64), np.asarray(b, dtype=np.float64), act) for W, b, act in layers]
    width = layers[0][0].shape[0]
    keep = list(keep)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keep).schema.fields]
                       + [f"{out_hidden} array<double>", f"{out} array<double>"])

    def act(z, name):
        if name == "relu":
            return np.maximum(z, 0.0)
        if name == "leaky_relu":
            return np.where(z > 0, z, 0.01 * z)
        if name == "sigmoid":
            return 1.0 / (1.0 + np.exp(-z))
        if name == "softmax":
            e = np.exp(z - z.max(axis=1, keepdims=True))
            return e / e.sum(axis=1, keepdims=True)
        return z

    def run(batches):
        import pandas as pd

        for pdf in batches:
            x = np.stack(pdf[col].to_numpy()) if len(pdf) else np.zeros((0, width))
            h = x
            hidden = x
            for i, (W, b, name) in enumerate(layers):
                h = act(h @ W + b, name)
                if i == len(layers) - 2:
                    hidden = h
            res = pdf[keep].copy()
            res[out_hidden] = list(hidden)
            res[out] = list(h)
            yield res

    scored = df.select(*keep, pad_to(as_doubles(F.col(col)), width).alias(col)).mapInPandas(run, schema)
    not_a_number = F.lit(float("nan"))  # which pandas hands back as null
    return scored.withColumns({c: F.transform(c, lambda v: F.coalesce(v, not_a_number)) for c in (out_hidden, out)})


# --------------------------------------------------------------------------- embeddings

def embedding_lookup(embeddings: DataFrame, id_col: str = "vec_id", col: str = "embedding") -> DataFrame:
    """``(id, vec)`` with vectors as doubles (null elements 0); null vectors dropped (they act as zeros)."""
    return embeddings.filter(F.col(col).isNotNull()).select(F.col(id_col).alias("_id"), as_doubles(F.col(col)).alias("_vec"))


def pad_to(vec: Column, width) -> Column:
    """Zero-pad or cut a double array to ``width``."""
    w = F.lit(width) if isinstance(width, int) else width
    return F.slice(F.concat(F.coalesce(vec, F.array().cast("array<double>")), F.array_repeat(F.lit(0.0), w)), 1, w)


def mean_vectors(rows: DataFrame, keys, vec: str, dim: int, length: str) -> DataFrame:
    """Per key, the sum of its vectors of ``dim`` numbers over ``length``; each number is a running sum, no vector is collected."""
    summed = rows.groupBy(*keys, length).agg(*[F.sum(F.coalesce(F.get(vec, F.lit(d)), F.lit(0.0))).alias(f"_s{d}") for d in range(dim)])
    mean = F.array(*[F.col(f"_s{d}") / F.col(length) for d in range(dim)]).cast("array<double>")
    return summed.select(*keys, mean.alias("_mean"))


def pool_embeddings(ids: DataFrame, embeddings: DataFrame, keys=("uid", "col_name"), ids_col: str = "ids") -> DataFrame:
    """Mean of the looked-up vectors over every position of each id array, padding included.

    Unknown ids and null vectors count as zero vectors; vectors are zero-padded to the longest.
    """
    lookup = embedding_lookup(embeddings)
    dim = lookup.agg(F.max(F.size("_vec"))).first()[0] or 0
    keys = list(keys)
    pos = ids.select(*keys, F.size(ids_col).alias("_L"), F.posexplode(ids_col).alias("_p", "_id"))
    joined = pos.join(checked_broadcast(lookup), "_id", "left")
    return mean_vectors(joined, keys, "_vec", dim, "_L").withColumnRenamed("_mean", "pooled")


def sequence_interactions(ids: DataFrame, embeddings: DataFrame, groups) -> DataFrame:
    """``(uid, item_col, interaction)``: the mean over all positions of the products of aligned columns' vectors.

    ``ids`` has the padded ``ids`` of each ``(uid, col_name)``.  ``groups`` names the columns whose positions belong together;
    the first one names the group, and all have one length.  Ids without a vector count as zero vectors.
    """
    lookup = embedding_lookup(embeddings)
    dim = lookup.agg(F.max(F.size("_vec"))).first()[0] or 0
    lookup, places = checked_broadcast(lookup), {c: (g[0], k) for g in groups for k, c in enumerate(g)}
    group = F.create_map(*[F.lit(x) for c, (item, _) in places.items() for x in (c, item)])
    place = F.create_map(*[F.lit(x) for c, (_, k) in places.items() for x in (c, k)])
    named = ids.filter(F.col("col_name").isin(*places)).select("uid", group[F.col("col_name")].alias("item_col"), place[F.col("col_name")].alias("_k"), "ids")
    most = max(map(len, groups))
    aligned = named.groupBy("uid", "item_col").agg(*[F.max(F.when(F.col("_k") == k, F.col("ids"))).alias(f"_ids{k}") for k in range(most)])
    rows = aligned.select("uid", "item_col", *[f"_ids{k}" for k in range(most)], F.size("_ids0").alias("_L"), F.explode(F.sequence(F.lit(0), F.size("_ids0") - 1)).alias("_p"))
    product = None
    for k in range(most):
        rows = rows.withColumn("_id", F.get(f"_ids{k}", F.col("_p"))).join(lookup.withColumnRenamed("_vec", f"_vec{k}"), "_id", "left").drop("_id")
        # A group without a column at this place has no ids there, so its product stays as it is.
        vec = F.coalesce(F.col(f"_vec{k}"), F.array().cast("array<double>"))
        times = lambda a, b: F.coalesce(a * b, F.lit(0.0))
        product = vec if product is None else F.when(F.col(f"_ids{k}").isNull(), product).otherwise(F.zip_with(product, vec, times))
    means = mean_vectors(rows.withColumn("_product", product), ["uid", "item_col"], "_product", dim, "_L")
    return means.withColumnRenamed("_mean", "interaction")


def embed_codes(df: DataFrame, embeddings: DataFrame, cols, widths, numbers: str, key: str = "uid") -> DataFrame:
    """Per row: for each code column j, the first ``widths[j]`` elements of the code's vector, then the numbers."""
    lookup = embedding_lookup(embeddings)
    codes = df.select(key, F.inline(F.array(*[F.struct(F.lit(j).alias("_j"), F.col(c).cast("long").alias("_id"))
                                              for j, c in enumerate(cols)])))
    width_of = F.element_at(F.array(*[F.lit(w) for w in widths]), F.col("_j") + 1)
    sliced = (codes.join(checked_broadcast(lookup), "_id", "left")
              .select(key, "_j", pad_to(F.col("_vec"), width_of).alias("_s")))
    own = [F.max(F.when(F.col("_j") == j, F.col("_s"))) for j in range(len(cols))]  # one vector a column
    grouped = sliced.groupBy(key).agg(F.concat(*own).alias("_e"))
    vec = F.concat(F.col("_e"), F.col(numbers))
    return grouped.join(df.select(key, numbers), key).select(key, vec.alias("vec"), F.size(vec).alias("width"))


# --------------------------------------------------------------------------- images

def crop_rescale(pixels: Column, side: int, crop: int, scale: float) -> Column:
    """Centre crop of a square row-major single-channel image, times ``scale``; null and NaN kept."""
    off = (side - crop) // 2
    idx = F.sequence(F.lit(0), F.lit(crop * crop - 1))
    return F.transform(idx, lambda i: F.element_at(
        pixels, ((F.floor(i / crop) + off) * side + (i % crop) + off + 1).cast("int")).cast("double") * F.lit(scale))


def max_pool(pixels: Column, side: int, size: int = 2) -> Column:
    """``size`` x ``size`` stride-``size`` maximum pooling of a square row-major image (NaN wins)."""
    out = side // size
    idx = F.sequence(F.lit(0), F.lit(out * out - 1))

    def cell(i, dr, dc):
        r = F.floor(i / out) * size + dr
        c = (i % out) * size + dc
        return F.element_at(pixels, (r * side + c + 1).cast("int")).cast("double")

    return F.transform(idx, lambda i: F.greatest(*[cell(i, dr, dc) for dr in range(size) for dc in range(size)]))
