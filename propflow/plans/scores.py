"""Fixed-weight scoring, embedding pooling and image jobs, with SQL statements of the same results.

The weights of the scoring jobs are given by closed-form rules of the element index,
so results are reproducible anywhere; they stand in for trained model weights.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as FE
from ..operators import prep, scoring, vocab
from ..sources.tables import Tables
from ..spec import CATEGORICAL_COLUMNS, HISTORY_GROUPS, HISTORY_LENGTHS, SEQUENCE_COLUMNS, family_of


def _embedding_rows(emb: DataFrame) -> DataFrame:
    return emb.filter(F.col("embedding").isNotNull()).select("vec_id", scoring.as_doubles(F.col("embedding")).alias("x"))


def crop_rescale_images(spark: SparkSession, folder: str) -> DataFrame:
    """8x8 single-channel images centre-cropped to 6x6 and scaled by 1/255."""
    emb = Tables(spark, folder).embeddings.filter(F.size("embedding") == 64)
    return emb.select("vec_id", scoring.crop_rescale(F.col("embedding"), 8, 6, 1.0 / 255).alias("pixels"))


def max_pool_images(spark: SparkSession, folder: str) -> DataFrame:
    """8x8 single-channel images max-pooled 2x2 with stride 2."""
    emb = Tables(spark, folder).embeddings
    emb = emb.filter((F.size("embedding") == 64) & ~F.exists("embedding", lambda v: v.isNull()))
    return emb.select("vec_id", scoring.max_pool(F.col("embedding"), 8, 2).alias("pooled"))


def fm_score(spark: SparkSession, folder: str) -> DataFrame:
    """Factorization-machine score of every embedding with rule-given weights (5 factors)."""
    rows = _embedding_rows(Tables(spark, folder).embeddings)
    score = scoring.fm_score(F.col("x"), 0.1, lambda i: ((i % 5) - 2) / 10.0,
                             lambda i, f: (((i + 3 * f) % 7) - 3) / 10.0, 5)
    return rows.select("vec_id", score.alias("score"))


def cross_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Three deep-and-cross layers with rule-given weights applied to every embedding."""
    rows = _embedding_rows(Tables(spark, folder).embeddings)
    out = scoring.cross_network(rows, "x", 3, lambda i, l: (((i + l) % 4) - 1.5) / 10.0, lambda i, l: F.lit(0.01 * l))
    return out.select("vec_id", "out")


def wide_score(spark: SparkSession, folder: str) -> DataFrame:
    """Wide-part logit and probability from one-hot slots and parsed numbers with rule-given weights."""
    enc = Tables(spark, folder).encoded_users
    active, _ = FE.one_hot_slots(FE.code_sizes(enc))
    rows = prep.parse_numeric_vectors(enc, keep=[active.alias("active")])
    logit = (F.lit(-0.2) + scoring._sum(F.transform("active", lambda s: ((s % 11) - 5) / 100.0))
             + scoring.weighted_sum(F.col("features"), lambda i: ((i % 3) - 1) / 10.0))
    return rows.select("uid", logit.alias("logit"), scoring.sigmoid(logit).alias("probability"))


def dense_weights(width: int, units: int = 8):
    """Rule-given weights of the two-layer scorer: hidden unit j reads input i with (((i*j) mod 5) - 2)/10."""
    W1 = np.array([[(((i * j) % 5) - 2) / 10.0 for j in range(units)] for i in range(width)])
    b1 = np.full(units, 0.05)
    W2 = np.array([[(j - 3.5) / 10.0] for j in range(units)])
    return [(W1, b1, "relu"), (W2, np.zeros(1), "sigmoid")]


def dense_score(spark: SparkSession, folder: str) -> DataFrame:
    """Two-layer dense network (ReLU hidden layer of 8, sigmoid output) with rule-given weights."""
    emb = Tables(spark, folder).embeddings.filter(F.col("embedding").isNotNull())
    width = emb.agg(F.max(F.size("embedding"))).first()[0] or 0
    out = scoring.dense_forward(emb, "embedding", dense_weights(width), keep=["vec_id"])
    return out.select("vec_id", "hidden", F.col("output")[0].alias("probability"))


def pool_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Mean embedding over every padded position of each encoded snapshot token column."""
    t = Tables(spark, folder)
    enc = t.encoded_users
    index = vocab.fit_token_index(enc, vocab.vocabulary_sizes(vocab.frequent_tokens(enc)))
    ids = vocab.encode_sequences(t.user_snapshot, index, SEQUENCE_COLUMNS)
    return scoring.pool_embeddings(ids, t.embeddings)


def sequence_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and history (hosts, products), how items, dates and visits at the same positions interact."""
    t = Tables(spark, folder)
    columns = tuple(HISTORY_LENGTHS)
    sizes = vocab.vocabulary_sizes(vocab.repeated_tokens(t.user_snapshot, columns, fold_case=True), sorted({family_of(c) for c in columns}))
    index = vocab.fit_token_index(t.user_snapshot, sizes, columns)
    ids = vocab.encode_sequences(t.user_snapshot, index, columns, lengths=HISTORY_LENGTHS)
    return scoring.sequence_interactions(ids, t.embeddings, HISTORY_GROUPS)


def embed_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: category-code embedding slices followed by the 32 parsed numbers."""
    t = Tables(spark, folder)
    enc = t.encoded_users
    counts = enc.agg(*[F.count_distinct(c).alias(c) for c in CATEGORICAL_COLUMNS]).first()
    widths = [int(math.floor(math.log1p(counts[c]))) + 1 for c in CATEGORICAL_COLUMNS]
    nums = prep.parse_numeric_vectors(enc)
    return scoring.embed_codes(enc.join(nums, "uid"), t.embeddings, CATEGORICAL_COLUMNS, widths, "features")


# --------------------------------------------------------------------------- SQL statements

_X = "list_transform(embedding, lambda v: coalesce(CAST(v AS DOUBLE), 0.0))"

CROP_RESCALE_IMAGES_SQL = """
SELECT vec_id, list_transform(range(36), lambda i: CAST(embedding[(1 + i // 6) * 8 + (1 + i % 6) + 1] AS DOUBLE)
  * (1.0 / 255)) AS pixels
FROM embeddings WHERE len(embedding) = 64
"""

MAX_POOL_IMAGES_SQL = """
SELECT vec_id, list_transform(range(16), lambda i: CAST(greatest(
    embedding[(2 * (i // 4)) * 8 + 2 * (i % 4) + 1], embedding[(2 * (i // 4)) * 8 + 2 * (i % 4) + 2],
    embedding[(2 * (i // 4) + 1) * 8 + 2 * (i % 4) + 1], embedding[(2 * (i // 4) + 1) * 8 + 2 * (i % 4) + 2])
  AS DOUBLE)) AS pooled
FROM embeddings WHERE len(embedding) = 64 AND list_count(embedding) = 64
"""

FM_SCORE_SQL = f"""
WITH x AS (SELECT vec_id, {_X} AS x FROM embeddings WHERE embedding IS NOT NULL),
e AS (SELECT vec_id, unnest(x) AS v, generate_subscripts(x, 1) - 1 AS i FROM x),
t AS (SELECT vec_id, i, v, ((i % 5) - 2) / 10.0 AS w, f, (((i + 3 * f) % 7) - 3) / 10.0 AS vf
      FROM e, range(5) r(f)),
s AS (SELECT vec_id, f, sum(vf * v) AS s, sum(vf * vf * v * v) AS q, sum(w * v) AS lin FROM t GROUP BY vec_id, f)
SELECT x.vec_id, coalesce(0.1 + max(s.lin) + 0.5 * sum(s.s * s.s - s.q), 0.1) AS score
FROM x LEFT JOIN s USING (vec_id) GROUP BY x.vec_id
"""


def _cross_sql() -> str:
    x = "x0"
    parts = []
    for layer in range(3):
        dot = f"list_sum(list_transform(range(len({x})), lambda i: {x}[i + 1] * ((((i + {layer}) % 4) - 1.5) / 10.0)))"
        parts.append(f"x{layer + 1} AS (SELECT vec_id, x0, list_transform(range(len(x0)), lambda i: "
                     f"x0[i + 1] * coalesce(d, 0.0) + {0.01 * layer} + {x}[i + 1]) AS x{layer + 1} FROM "
                     f"(SELECT *, {dot} AS d FROM x{layer}))")
        x = f"x{layer + 1}"
    return ",\n".join(parts)


CROSS_LAYERS_SQL = f"""
WITH x0 AS (SELECT vec_id, {_X} AS x0 FROM embeddings WHERE embedding IS NOT NULL),
{_cross_sql()}
SELECT vec_id, x3 AS out FROM x3
"""


def _wide_sql() -> str:
    from .features import ONE_HOT_CODES_SQL, PARSE_NUMERIC_VECTORS_SQL

    return f"""
WITH oh AS ({ONE_HOT_CODES_SQL}),
nv AS ({PARSE_NUMERIC_VECTORS_SQL}),
l AS (SELECT oh.uid, -0.2 + list_sum(list_transform(active, lambda s: ((s % 11) - 5) / 100.0))
        + coalesce(list_sum(list_transform(range(len(features)), lambda i: features[i + 1] * (((i % 3) - 1) / 10.0))), 0.0)
        AS logit FROM oh JOIN nv USING (uid))
SELECT uid, logit, 1 / (1 + exp(-logit)) AS probability FROM l
"""


WIDE_SCORE_SQL = _wide_sql()

DENSE_SCORE_SQL = f"""
WITH x AS (SELECT vec_id, {_X} AS x FROM embeddings WHERE embedding IS NOT NULL),
h AS (SELECT vec_id, list_transform(range(8), lambda j: greatest(0.0, 0.05 + coalesce(list_sum(
        list_transform(range(len(x)), lambda i: x[i + 1] * ((((i * j) % 5) - 2) / 10.0))), 0.0))) AS hidden FROM x)
SELECT vec_id, hidden,
  1 / (1 + exp(-list_sum(list_transform(range(8), lambda j: hidden[j + 1] * ((j - 3.5) / 10.0))))) AS probability
FROM h
"""
