"""Vocabulary and sequence-encoding jobs, with SQL statements of the same results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import ASCII_PUNCTUATION
from ..operators import prep, splits, vocab
from ..session import work_path
from ..sources import store
from ..sources.tables import Tables
from ..spec import ENCODED_LENGTHS, ENCODED_TOKEN_COLUMNS, SEQUENCE_COLUMNS, TARGET_COLUMNS


def _index(encoded: DataFrame, cols=ENCODED_TOKEN_COLUMNS) -> DataFrame:
    sizes = vocab.vocabulary_sizes(vocab.repeated_tokens(encoded, cols))
    return vocab.fit_token_index(encoded, sizes, cols)


def frequent_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens seen more than five times per family of the encoded input, ranked."""
    return vocab.frequent_tokens(Tables(spark, folder).encoded_users).select("family", "token", "freq", "freq_rank")


def vocabulary_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary size and embedding width per family."""
    return vocab.vocabulary_sizes(vocab.repeated_tokens(Tables(spark, folder).encoded_users))


def fit_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per-family token ids (0 pad, 1 unknown, then by falling count) below the vocabulary size."""
    return _index(Tables(spark, folder).encoded_users)


def apply_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot token columns encoded with the index fitted on the encoded input, padded to fixed lengths."""
    t = Tables(spark, folder)
    ids = vocab.encode_sequences(t.user_snapshot, _index(t.encoded_users), SEQUENCE_COLUMNS)
    return ids.select("uid", "col_name", "ids")


def encode_sequence_inputs(spark: SparkSession, folder: str, out: str | None = None, users: DataFrame | None = None,
                           lengths: dict[str, int] = ENCODED_LENGTHS) -> DataFrame:
    """Encode the neural input's token columns per split and store vocabularies and encoded rows.

    Writes ``<out>/vocabulary`` (one table of all families), ``<out>/sequences`` partitioned by
    split, and ``<out>/dense`` with the parsed numeric vectors and label flags; returns the
    stored sequences read back.  ``users`` may replace the table ``encoded_users``; ``lengths`` names
    the token columns and how many ids each keeps.
    """
    enc = Tables(spark, folder).encoded_users if users is None else users
    out = out or work_path(spark, "encoded-inputs")
    index = _index(enc, tuple(lengths))
    store.save_vocabulary(index, f"{out}/vocabulary")
    index = store.load_vocabulary(spark, f"{out}/vocabulary")
    labels = prep.parse_label_vectors(enc)
    flags = labels.select("uid", *[F.col("labels")[i].alias(c) for i, c in enumerate(TARGET_COLUMNS)])
    split = splits.stratified_split(flags, "uid", TARGET_COLUMNS).select("uid", "split")
    dense = (prep.parse_numeric_vectors(enc).join(labels, "uid").join(split, "uid"))
    dense.write.partitionBy("split").parquet(f"{out}/dense")
    seqs = vocab.encode_sequences(enc, index, tuple(lengths), lengths=lengths).join(split, "uid")
    store.write_by_split(seqs, f"{out}/sequences")
    return spark.read.parquet(f"{out}/sequences").select("uid", "col_name", "family", "ids", "split")


def encoded_split_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Store the encoded inputs by split and read back the test split alone (other folders are pruned)."""
    base = work_path(spark, "split-round-trip")
    encode_sequence_inputs(spark, folder, base)
    return store.read_split(spark, f"{base}/sequences", "test").select("uid", "col_name", "family", "ids")


def vocabulary_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode snapshot columns with a fitted index and with the same index saved and loaded in a new session."""
    t = Tables(spark, folder)
    fitted = _index(t.encoded_users)
    path = work_path(spark, "vocabulary")
    store.save_vocabulary(fitted, path)
    other = spark.newSession()
    loaded = store.load_vocabulary(other, path)
    reloaded_ids = work_path(spark, "vocabulary-reloaded-ids")
    (vocab.encode_sequences(Tables(other, folder).user_snapshot, loaded, SEQUENCE_COLUMNS)
     .select("uid", "col_name", F.col("ids").alias("b")).write.parquet(reloaded_ids))
    a = vocab.encode_sequences(t.user_snapshot, fitted, SEQUENCE_COLUMNS).select("uid", "col_name", F.col("ids").alias("a"))
    return _same(a, spark.read.parquet(reloaded_ids))


def _same(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.join(b, ["uid", "col_name"], "full").select(
        "uid", "col_name", F.coalesce(F.col("a") == F.col("b"), F.lit(False)).alias("same"))


def vectorize_text(spark: SparkSession, folder: str, max_tokens: int = 1000, length: int = 50) -> DataFrame:
    """Documents as 50-id sequences over the 998 commonest words (0 pads, 1 is unknown)."""
    docs = Tables(spark, folder).documents
    vmap = vocab.vocabulary_map(vocab.fit_text_vocabulary(docs, "text", max_tokens), max_tokens)
    return docs.select("doc_id", vocab.vectorize(docs, "text", vmap, length).alias("ids"))


# --------------------------------------------------------------------------- SQL statements

_FAMILY_CASE = """CASE
  WHEN col_name LIKE '%set\\_%' ESCAPE '\\' THEN 'insurances'
  WHEN col_name LIKE '%host\\_%' ESCAPE '\\' THEN 'hosts'
  WHEN col_name LIKE '%products\\_%' ESCAPE '\\' THEN 'products'
  WHEN col_name LIKE '%label\\_%' ESCAPE '\\' THEN 'labels'
  WHEN col_name LIKE '%keypress\\_%' ESCAPE '\\' THEN 'keypress'
  WHEN col_name LIKE '%rule\\_name\\_%' ESCAPE '\\' THEN 'rules'
  WHEN col_name LIKE '%semantic\\_%' ESCAPE '\\' THEN 'semantics'
  ELSE 'model_value' END"""


def _long(table: str, cols, nulls: bool) -> str:
    inc = "INCLUDE NULLS " if nulls else ""
    return (f"SELECT uid, col_name, {_FAMILY_CASE} AS family, text FROM (SELECT * FROM (SELECT uid, "
            f"{', '.join(cols)} FROM {table}) UNPIVOT {inc}(text FOR col_name IN ({', '.join(cols)})))")


_FREQUENT = f"""
fl AS ({_long('encoded_users', ENCODED_TOKEN_COLUMNS, False)}),
ft AS (SELECT family, unnest(string_split(text, ' ')) AS token FROM fl),
freq AS (SELECT family, token, count(*) AS freq FROM ft GROUP BY family, token HAVING count(*) > 5)"""

FREQUENT_TOKENS_SQL = f"""
WITH {_FREQUENT}
SELECT family, token, freq,
  CAST(row_number() OVER (PARTITION BY family ORDER BY freq DESC, token) AS INTEGER) AS freq_rank FROM freq
"""

_SIZES = f"""{_FREQUENT},
fams AS (SELECT unnest(['products', 'keypress', 'rules', 'semantics', 'insurances', 'model_value']) AS family),
sizes AS (SELECT f.family, count(freq.token) AS n_frequent, count(freq.token) + 100 AS vocab_size,
          CAST(floor(ln(1 + count(freq.token) + 100)) + 2 AS INTEGER) AS embed_width
          FROM fams f LEFT JOIN freq ON freq.family = f.family GROUP BY f.family)"""

VOCABULARY_SIZES_SQL = f"WITH {_SIZES} SELECT * FROM sizes"

_INDEX = f"""{_SIZES},
il AS ({_long('encoded_users', ENCODED_TOKEN_COLUMNS, True)}),
it AS (SELECT family, unnest(list_filter(string_split(lower(coalesce(text, '')), ' '), lambda x: x <> '')) AS token
       FROM il),
ic AS (SELECT family, token, count(*) AS freq FROM it GROUP BY family, token),
ir AS (SELECT family, token, freq, row_number() OVER (PARTITION BY family ORDER BY freq DESC, token) + 1 AS token_id
       FROM ic),
idx AS (SELECT ir.family, token, freq, CAST(token_id AS INTEGER) AS token_id FROM ir JOIN sizes USING (family)
        WHERE token_id < vocab_size)"""

FIT_TOKEN_INDEX_SQL = f"WITH {_INDEX} SELECT family, token, freq, token_id FROM idx"

APPLY_TOKEN_INDEX_SQL = f"""
WITH {_INDEX},
al AS ({_long('user_snapshot', SEQUENCE_COLUMNS, True)}),
ta AS (SELECT uid, col_name, family,
         CASE WHEN col_name IN ('called_products_0009', 'sms_sent_products_0009') THEN 10
              WHEN col_name = 'set_all_ins_host_180' THEN 5 ELSE 3 END AS l,
         list_filter(string_split(lower(coalesce(text, '')), ' '), lambda x: x <> '') AS toks FROM al),
ae AS (SELECT uid, col_name, family, unnest(toks[1:l]) AS token, generate_subscripts(toks[1:l], 1) AS pos FROM ta),
aj AS (SELECT ae.uid, ae.col_name, ae.pos, coalesce(idx.token_id, 1) AS id
       FROM ae LEFT JOIN idx ON idx.family = ae.family AND idx.token = ae.token),
ag AS (SELECT uid, col_name, list(id ORDER BY pos) AS ids FROM aj GROUP BY uid, col_name)
SELECT ta.uid, ta.col_name,
  list_concat(coalesce(ag.ids, []::INTEGER[]),
              list_transform(range(ta.l - len(coalesce(ag.ids, []::INTEGER[]))), lambda i: CAST(0 AS INTEGER))) AS ids
FROM ta LEFT JOIN ag ON ag.uid = ta.uid AND ag.col_name = ta.col_name
"""


def _punct_class() -> str:
    return "[" + "".join("\\" + ch if ch in "\\[]^-" else ch for ch in ASCII_PUNCTUATION).replace("'", "''") + "]"


VECTORIZE_TEXT_SQL = f"""
WITH c AS (SELECT doc_id, regexp_replace(regexp_replace(lower(text), '{_punct_class()}', '', 'g'),
             '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g') AS t FROM documents),
w AS (SELECT doc_id, CASE WHEN coalesce(t, '') = '' THEN []::VARCHAR[]
                          ELSE regexp_split_to_array(t, '[ \\t\\n\\x0B\\f\\r]+') END AS words FROM c),
v AS (SELECT word, count(*) AS freq FROM (SELECT unnest(words) AS word FROM w) GROUP BY word
      ORDER BY freq DESC, word LIMIT 998),
vi AS (SELECT word, row_number() OVER (ORDER BY freq DESC, word) + 1 AS token_id FROM v),
e AS (SELECT doc_id, unnest(words[1:50]) AS word, generate_subscripts(words[1:50], 1) AS pos FROM w),
j AS (SELECT e.doc_id, e.pos, CAST(coalesce(vi.token_id, 1) AS INTEGER) AS id FROM e LEFT JOIN vi USING (word)),
g AS (SELECT doc_id, list(id ORDER BY pos) AS ids FROM j GROUP BY doc_id)
SELECT w.doc_id, list_concat(coalesce(g.ids, []::INTEGER[]),
  list_transform(range(50 - len(coalesce(g.ids, []::INTEGER[]))), lambda i: CAST(0 AS INTEGER))) AS ids
FROM w LEFT JOIN g USING (doc_id)
"""
