"""Feature encoders of the wide and encoded user tables.

Fitted statistics (indexes, medians, offsets, document frequencies) are computed
with distributed aggregates; only bounded parameter rows (one per column, or one
per distinct category value) ever reach the driver or a broadcast.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations

from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import portable_hash
from ..session import checked_broadcast, cut_lineage
from ..spec import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, SNAPSHOT_TOKEN_COLUMNS
from .prep import categorical_long, long_tokens

# --------------------------------------------------------------------------- categorical indexes


def fit_category_index(df: DataFrame, cols=CATEGORICAL_COLUMNS, key: str = "uid") -> DataFrame:
    """``(col_name, value, idx, freq)``: values by falling count, ties by value; nulls not indexed."""
    counts = (categorical_long(df, cols, key).filter(F.col("value").isNotNull())
              .groupBy("col_name", "value").agg(F.count(F.lit(1)).alias("freq")))
    w = Window.partitionBy("col_name").orderBy(F.desc("freq"), F.asc("value"))
    return counts.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))


def category_sizes(index: DataFrame, cols=CATEGORICAL_COLUMNS) -> DataFrame:
    """K per column (0 for a column without values)."""
    names = index.sparkSession.createDataFrame([(c,) for c in cols], "col_name string")
    k = index.groupBy("col_name").agg(F.count(F.lit(1)).cast("int").alias("K"))
    return names.join(k, "col_name", "left").select("col_name", F.coalesce("K", F.lit(0)).alias("K"))


def index_categories(df: DataFrame, cols=CATEGORICAL_COLUMNS, key: str = "uid", index: DataFrame | None = None) -> DataFrame:
    """One row per (key, col_name): the value, its index (K for null and unseen) and the one-hot width K+1."""
    if index is None:
        index = fit_category_index(df, cols, key)
    sizes = F.broadcast(category_sizes(index, cols))
    lookup = checked_broadcast(index.select("col_name", "value", "idx"))
    return (categorical_long(df, cols, key)
            .join(lookup, ["col_name", "value"], "left")
            .join(sizes, "col_name")
            .select(key, "col_name", "value", F.coalesce("idx", "K").alias("idx"), (F.col("K") + 1).alias("width")))


def category_cardinalities(df: DataFrame, cols=CATEGORICAL_COLUMNS, key: str = "uid", approx: bool = False,
                           rsd: float = 0.01) -> DataFrame:
    """Distinct non-null count per column (exact, or HyperLogLog++ with relative error ``rsd``)."""
    long = categorical_long(df, cols, key)
    if approx:
        est = long.groupBy("col_name").agg(F.approx_count_distinct("value", rsd).cast("double").alias("estimate"))
        return est.select("col_name", "estimate",
                          (F.floor(F.log1p(F.round("estimate"))) + 1).cast("int").alias("embed_width"))
    exact = long.groupBy("col_name").agg(F.count_distinct("value").alias("cardinality"))
    return exact.select("col_name", "cardinality",
                        (F.floor(F.log1p(F.col("cardinality").cast("double"))) + 1).cast("int").alias("embed_width"))


# --------------------------------------------------------------------------- token columns

def tokenize(df: DataFrame, cols=SNAPSHOT_TOKEN_COLUMNS, key: str = "uid") -> DataFrame:
    """``(key, col_name, tokens)``: lower-case split at every white-space character (Spark ML Tokenizer)."""
    long = long_tokens(df, key, cols)
    return Tokenizer(inputCol="text", outputCol="tokens").transform(long).select(key, "col_name", "tokens")


def hashed_term_counts(tokens: DataFrame, buckets: int = 10_000, key: str = "uid") -> DataFrame:
    """Token counts per hash bucket (Spark ML HashingTF, MurmurHash3 of the UTF-8 text), zero buckets omitted."""
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=buckets).transform(tokens)
    vec = F.unwrap_udt("tf")
    return (tf.select(key, "col_name", F.inline(F.arrays_zip(vec["indices"].alias("bucket"),
                                                               vec["values"].alias("n"))))
            .filter(F.col("n") != 0))


# Terms whose frequencies are broadcast; any other term has less than this part of all (row, term) pairs.
COMMON_TERMS = 10_000


def tf_idf_weights(tokens: DataFrame, key: str = "uid") -> DataFrame:
    """Exact term weights ``tf * ln((N+1)/(df+1))`` per (key, col_name, term), unnormalised.

    N is the row count of the input table; df counts the rows whose tokens include the term.
    Frequencies of the commonest terms are broadcast, so no term with many rows is shuffled to one
    task; the other terms meet their frequencies in a shuffle join.
    """
    n_rows = tokens.groupBy("col_name").count().agg(F.max("count")).first()[0] or 0
    tf = (tokens.select(key, "col_name", F.explode("tokens").alias("term"))
          .groupBy(key, "col_name", "term").agg(F.count(F.lit(1)).alias("tf")))
    tf = cut_lineage(tokens.sparkSession, tf, "term-counts")
    dfreq = tf.groupBy("col_name", "term").agg(F.count(F.lit(1)).alias("df"))
    term = ["col_name", "term"]
    common = F.broadcast(dfreq.orderBy(F.desc("df"), *term).limit(COMMON_TERMS))
    rest = tf.join(common, term, "left_anti").join(dfreq, term)
    return (tf.join(common, term).unionByName(rest)
            .select(key, "col_name", "term", "tf",
                    (F.col("tf") * F.log(F.lit(n_rows + 1.0) / (F.col("df") + 1.0))).alias("weight")))


# --------------------------------------------------------------------------- medians

def _present(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (c != F.lit(0.0))


def _numeric_long(df: DataFrame, cols) -> DataFrame:
    vals = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot([], list(cols), "col_name", "v")
    return vals.filter(_present(F.col("v")))


def exact_lower_medians(df: DataFrame, cols=NUMERIC_COLUMNS, small: int = 10_000, splits: int = 32,
                        accuracy: int = 10_000) -> dict:
    """Per column, the smallest present value v with at least half of the present values <= v.

    Missing values (null, NaN, 0) are excluded; a column without present values gets None.  Each round
    cuts the open interval around the target rank at approximate quantiles, which are values of the
    column, counts exactly how many values lie between and on them, and keeps the part that holds the
    rank.  So every round shrinks the interval, and once it has at most ``small`` values they are ranked.
    """
    vals = _numeric_long(df, cols)
    stats = vals.groupBy("col_name").agg(F.count(F.lit(1)).alias("n")).collect()
    result = {c: None for c in cols}
    # Per column: the interval's exclusive ends, the rank within it and its number of values.
    open_cols = {r["col_name"]: (-math.inf, math.inf, (r["n"] + 1) // 2, r["n"]) for r in stats}
    while open_cols:
        name, v = F.col("col_name"), F.col("v")
        inside = reduce(lambda a, b: a | b, [(name == c) & (v >= lo) & (v <= hi) & ((v != lo) | F.lit(lo == -math.inf))
                                             & ((v != hi) | F.lit(hi == math.inf)) for c, (lo, hi, _, _) in open_cols.items()])
        rest = vals.filter(inside)
        few = [c for c, s in open_cols.items() if s[3] <= small]
        if few:
            ranked = rest.filter(name.isin(few)).withColumn("r", F.row_number().over(Window.partitionBy("col_name").orderBy("v")))
            wanted = reduce(lambda a, b: a | b, [(name == c) & (F.col("r") == open_cols[c][2]) for c in few])
            result.update({r["col_name"]: r["v"] for r in ranked.filter(wanted).collect()})
        open_cols = {c: s for c, s in open_cols.items() if s[3] > small}
        if not open_cols:
            break
        rest = rest.filter(name.isin(list(open_cols)))
        shares = F.array(*[F.lit((i + 1) / (splits + 1)) for i in range(splits)])
        points = {r["col_name"]: sorted(set(r["q"])) for r in
                  rest.groupBy("col_name").agg(F.percentile_approx("v", shares, accuracy).alias("q")).collect()}
        own = F.coalesce(*[F.when(name == c, F.array(*[F.lit(x) for x in q])) for c, q in points.items()])
        below = F.size(F.filter(own, lambda x: x < v))
        counts = rest.groupBy("col_name", below.alias("below"), F.array_contains(own, v).alias("on")).agg(F.count(F.lit(1)).alias("n"))
        parts: dict = {c: [] for c in open_cols}
        for r in counts.collect():
            parts[r["col_name"]].append((r["below"], not r["on"], r["n"]))
        for c, (lo, hi, rank, _) in list(open_cols.items()):
            q = points[c]
            # A split point and the values below it have the same number of points below; those below come first.
            for k, between, n in sorted(parts[c], key=lambda x: (x[0], not x[1])):
                if rank > n:
                    rank -= n
                elif between:
                    open_cols[c] = (q[k - 1] if k else lo, q[k] if k < len(q) else hi, rank, n)
                    break
                else:
                    result[c] = q[k]
                    del open_cols[c]
                    break
    return result


def approx_medians(df: DataFrame, cols=NUMERIC_COLUMNS, accuracy: int = 10_000) -> dict:
    """Per column, an approximate median of the present values (rank error at most n/accuracy)."""
    vals = _numeric_long(df, cols)
    rows = vals.groupBy("col_name").agg(F.percentile_approx("v", 0.5, accuracy).alias("m")).collect()
    out = {c: None for c in cols}
    out.update({r["col_name"]: r["m"] for r in rows})
    return out


def impute(df: DataFrame, medians: dict, key: str = "uid") -> DataFrame:
    """Replace null, NaN and 0 by the column's median; present values pass through unchanged."""
    exprs = []
    for c, m in medians.items():
        x = F.col(c).cast("double")
        exprs.append((x if m is None else F.when(_present(x), x).otherwise(F.lit(float(m)))).alias(c))
    return df.select(key, *exprs)


# --------------------------------------------------------------------------- integer codes

def code_sizes(df: DataFrame, cols=CATEGORICAL_COLUMNS) -> list[int]:
    """K per code column: one more than its largest code (0 for an all-null column)."""
    row = df.agg(*[F.max(c).alias(c) for c in cols]).first()
    return [0 if row[c] is None else int(row[c]) + 1 for c in cols]


def one_hot_slots(sizes, cols=CATEGORICAL_COLUMNS) -> tuple[Column, int]:
    """The active slot of each code column, and the number of slots: K+2 a column; negative codes take the last."""
    offsets, total = [], 0
    for k in sizes:
        offsets.append(total)
        total += k + 2
    slots = [F.when(F.col(c) < 0, F.lit(off + k + 1)).otherwise(F.lit(off) + F.col(c)).cast("int")
             for c, off, k in zip(cols, offsets, sizes)]
    return F.array(*slots), total


def one_hot_codes(df: DataFrame, cols=CATEGORICAL_COLUMNS, sizes=None, key: str = "uid") -> DataFrame:
    """``(key, active, width)``: the active one-hot slots of every row and the number of slots."""
    active, width = one_hot_slots(sizes or code_sizes(df, cols), cols)
    return df.select(key, active.alias("active"), F.lit(width).alias("width"))


def cross_pairs(cols=CATEGORICAL_COLUMNS):
    """Column pairs (i < j) in order of i then j."""
    return list(combinations(cols, 2))


CROSS_BINS = 128


def _pair_places(n: int) -> Column:
    """Each pair's number and the places of its two columns among ``n``."""
    return F.array(*[F.struct(F.lit(p).alias("p"), F.lit(a).alias("a"), F.lit(b).alias("b")) for p, (a, b) in enumerate(cross_pairs(range(n)))])


def _crossed(first: Column, second: Column, pair: Column, bins: int) -> tuple[Column, Column]:
    """The cross key of two codes and its slot."""
    key = F.concat_ws("_", first, second)
    return key, (pair * bins + F.pmod(portable_hash(key), F.lit(bins))).cast("int")


def hashed_crosses(df: DataFrame, cols=CATEGORICAL_COLUMNS, bins: int = CROSS_BINS, key: str = "uid") -> DataFrame:
    """One row per (key, pair): the cross key ``a_b`` and its slot ``bins*p + hash(key) mod bins``."""
    rows = df.select(key, F.array(*[F.col(c).cast("string") for c in cols]).alias("codes"), F.inline(_pair_places(len(cols))))
    cross_key, slot = _crossed(F.col("codes")[F.col("a")], F.col("codes")[F.col("b")], F.col("p"), bins)
    return rows.select(key, "p", cross_key.alias("cross_key"), slot.alias("slot"))


def cross_slots(cols=CATEGORICAL_COLUMNS, bins: int = CROSS_BINS) -> Column:
    """The slots of ``hashed_crosses`` as one array per row."""
    codes = F.array(*[F.col(c).cast("string") for c in cols])
    return F.transform(_pair_places(len(cols)), lambda x: _crossed(codes[x["a"]], codes[x["b"]], x["p"], bins)[1])


def embed_width(k: int, extra: int = 1) -> int:
    """Embedding width ``floor(ln(1 + k)) + extra``."""
    return int(math.floor(math.log1p(k))) + extra
