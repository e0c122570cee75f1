"""Token vocabularies, token-to-id indexes and padded id sequences.

A vocabulary is a table ``(family, token, freq, token_id)``; it is saved as
Parquet and joined to exploded tokens, never pickled.  Index lookups broadcast
the index only after its row count is checked; a larger index is shuffle-joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import lower_tokens, pad_ids, split_single_space, strip_punctuation
from ..session import checked_broadcast, cut_lineage
from ..spec import DEFAULT_SEQUENCE_LENGTH, ENCODED_FAMILIES, ENCODED_TOKEN_COLUMNS, SEQUENCE_LENGTHS
from .prep import family_expr, long_tokens


def raw_token_counts(df: DataFrame, cols=ENCODED_TOKEN_COLUMNS, key: str = "uid", fold_case: bool = False) -> DataFrame:
    """Case-kept token counts per family; null values skipped, empty tokens kept.

    With ``fold_case`` tokens are lower-cased and empty ones dropped, as in a token index.
    """
    long = long_tokens(df, key, cols, null_as=None).filter(F.col("text").isNotNull())
    tokens = lower_tokens if fold_case else split_single_space
    return (long.select(family_expr(F.col("col_name"), cols).alias("family"),
                        F.explode(tokens(F.col("text"))).alias("token"))
            .groupBy("family", "token").agg(F.count(F.lit(1)).alias("freq")))


def rank_tokens(counts: DataFrame, out: str) -> DataFrame:
    """Number each family's tokens from 1 by falling ``freq``, then token.

    Tokens are stored in ranges of that order; a token's number is its place in its range after the
    sizes of the ranges before, so a family of any size is spread over many tasks.
    """
    order = [F.desc("freq"), F.asc("token")]
    ranges = counts.repartitionByRange(F.asc("family"), *order).withColumn("_range", F.spark_partition_id())
    stored = cut_lineage(counts.sparkSession, ranges, "token-ranges")
    earlier = Window.partitionBy("family").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each family and range.
    sizes = stored.groupBy("family", "_range").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select("family", "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("family", "_range").orderBy(*order))
    ranked = stored.withColumn("_place", place).join(F.broadcast(before), ["family", "_range"])
    return ranked.withColumn(out, (F.col("_before") + F.col("_place")).cast("int")).select(*counts.columns, out)


def repeated_tokens(df: DataFrame, cols=ENCODED_TOKEN_COLUMNS, above: int = 5, key: str = "uid", fold_case: bool = False) -> DataFrame:
    """Tokens counted more than ``above`` times per family."""
    return raw_token_counts(df, cols, key, fold_case).filter(F.col("freq") > above)


def frequent_tokens(df: DataFrame, cols=ENCODED_TOKEN_COLUMNS, above: int = 5, key: str = "uid") -> DataFrame:
    """Tokens counted more than ``above`` times per family, ranked by falling count then token."""
    return rank_tokens(repeated_tokens(df, cols, above, key), "freq_rank")


def vocabulary_sizes(frequent: DataFrame, families=ENCODED_FAMILIES, slack: int = 100) -> DataFrame:
    """V = frequent-token count + ``slack`` per family (empty families included), and embedding width."""
    spark = frequent.sparkSession
    names = spark.createDataFrame([(f,) for f in families], "family string")
    n = frequent.groupBy("family").agg(F.count(F.lit(1)).alias("n_frequent"))
    out = names.join(n, "family", "left").select("family", F.coalesce("n_frequent", F.lit(0)).alias("n_frequent"))
    v = F.col("n_frequent") + F.lit(slack)
    return out.select("family", "n_frequent", v.alias("vocab_size"),
                      (F.floor(F.log1p(v.cast("double"))) + 2).cast("int").alias("embed_width"))


def fit_token_index(df: DataFrame, sizes: DataFrame, cols=ENCODED_TOKEN_COLUMNS, key: str = "uid") -> DataFrame:
    """Per family: lower-cased tokens by falling count (ties by token) get ids 2, 3, ... below V."""
    long = long_tokens(df, key, cols)
    counts = (long.select(family_expr(F.col("col_name"), cols).alias("family"),
                          F.explode(lower_tokens(F.col("text"))).alias("token"))
              .groupBy("family", "token").agg(F.count(F.lit(1)).alias("freq")))
    ranked = rank_tokens(counts, "_rank").withColumn("token_id", F.col("_rank") + 1)
    return (ranked.join(F.broadcast(sizes.select("family", "vocab_size")), "family")
            .filter(F.col("token_id") < F.col("vocab_size"))
            .select("family", "token", "freq", "token_id"))


def encode_sequences(df: DataFrame, index: DataFrame, cols=ENCODED_TOKEN_COLUMNS, key: str = "uid",
                     lengths: dict | None = None, default_length: int = DEFAULT_SEQUENCE_LENGTH) -> DataFrame:
    """``(key, col_name, family, ids)``: the first L token ids of each column, unknown as 1, padded with 0.

    Only the first L token positions are exploded and joined, so long texts cost O(L) per cell.
    """
    lengths = SEQUENCE_LENGTHS if lengths is None else lengths

    def length_of(col_name: Column) -> Column:
        expr = F.lit(default_length)
        for c in cols:
            expr = F.when(col_name == F.lit(c), F.lit(lengths.get(c, default_length))).otherwise(expr)
        return expr

    long = long_tokens(df, key, cols).select(
        key, "col_name", family_expr(F.col("col_name"), cols).alias("family"),
        length_of(F.col("col_name")).alias("L"), lower_tokens(F.col("text")).alias("toks"))
    long = long.withColumn("toks", F.slice("toks", 1, F.col("L")))
    exploded = long.select(key, "col_name", "family", "L", F.posexplode_outer("toks").alias("pos", "token"))
    lookup = checked_broadcast(index.select("family", "token", "token_id"))
    joined = exploded.join(lookup, ["family", "token"], "left").withColumn(
        "id", F.when(F.col("token").isNull(), F.lit(None)).otherwise(F.coalesce("token_id", F.lit(1))))
    grouped = joined.groupBy(key, "col_name", "family", "L").agg(
        F.array_sort(F.collect_list(F.when(F.col("id").isNotNull(), F.struct("pos", "id")))).alias("e"))
    ids = F.transform("e", lambda x: x["id"])
    padded = F.slice(F.concat(ids, F.array_repeat(F.lit(0), F.col("L"))), 1, F.col("L"))
    return grouped.select(key, "col_name", "family", padded.alias("ids"))


def vectorizer_words(col: Column) -> Column:
    """Lower-cased words with ASCII punctuation removed, split on runs of white space."""
    cleaned = F.regexp_replace(strip_punctuation(F.lower(col)), r"^\s+|\s+$", "")
    return F.when(F.coalesce(cleaned, F.lit("")) == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(cleaned, r"\s+", -1))


def fit_text_vocabulary(texts: DataFrame, col: str, max_tokens: int = 1000) -> DataFrame:
    """The ``max_tokens - 2`` commonest words with ids from 2 (0 pads, 1 is unknown), ties by word.

    The top-k is taken with a per-partition bounded sort, so the vocabulary costs one small shuffle.
    """
    counts = (texts.select(F.explode(vectorizer_words(F.col(col))).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("freq")))
    top = counts.orderBy(F.desc("freq"), F.asc("word")).limit(max_tokens - 2)
    w = Window.orderBy(F.desc("freq"), F.asc("word"))
    return top.withColumn("token_id", (F.row_number().over(w) + 1).cast("int"))


# Parts of a vocabulary by hash: a word is sought among the few words of its part only.
WORD_PARTS = 256


def _part(word: Column) -> Column:
    return F.pmod(F.hash(word), F.lit(WORD_PARTS))


def vocabulary_map(vocab: DataFrame, max_entries: int) -> Column:
    """The vocabulary as a literal array of maps, one for each hash part; ``max_entries`` bounds its size."""
    rows = vocab.select("word", "token_id", _part(F.col("word")).alias("part")).collect()
    if len(rows) > max_entries:
        raise ValueError("vocabulary larger than its bound")
    parts = [[] for _ in range(WORD_PARTS)]
    for row in rows:
        parts[row["part"]] += [F.lit(row["word"]), F.lit(row["token_id"])]
    return F.array(*[F.create_map(*entries).cast("map<string,int>") for entries in parts])


def vectorize(texts: DataFrame, col: str, vocab_map: Column, length: int = 50) -> Column:
    """First ``length`` word ids of a text, unknown as 1, right-padded with 0."""
    words = F.slice(vectorizer_words(F.col(col)), 1, length)
    found = F.transform(words, lambda w: F.coalesce(F.try_element_at(F.get(vocab_map, _part(w)), w), F.lit(1)))
    return pad_ids(found, length)
