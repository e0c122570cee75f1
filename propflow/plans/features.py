"""Feature-preparation jobs over the wide snapshot and the encoded neural input.

The ``*_SQL`` constants state the same results in plain SQL over the tables
registered under their names; the test suite runs them in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as FE
from ..operators import prep
from ..functions.text import normalize_host
from ..session import one_per_key
from ..sources.tables import Tables
from ..spec import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, SNAPSHOT_TOKEN_COLUMNS


def clean_wide_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The wide snapshot cleaned for the tree path: texts filled and joined per family, targets packed."""
    return prep.clean_wide_snapshot(Tables(spark, folder).user_snapshot)


def route_token_families(spark: SparkSession, folder: str) -> DataFrame:
    """Every token column of the encoded input as (uid, col_name, family, text) rows."""
    return prep.route_token_families(Tables(spark, folder).encoded_users)


def parse_numeric_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The bracketed numeric feature strings as zero-padded double arrays."""
    return prep.parse_numeric_vectors(Tables(spark, folder).encoded_users)


def parse_label_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The bracketed three-flag label strings as int arrays."""
    return prep.parse_label_vectors(Tables(spark, folder).encoded_users)


def explode_tokens(spark: SparkSession, folder: str, column: str = "clicked_products_0009") -> DataFrame:
    """One row per token position of a snapshot token column, as the vocabulary counter sees it."""
    return prep.explode_tokens(Tables(spark, folder).user_snapshot, column)


def non_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null count of every snapshot column."""
    return prep.non_null_counts(Tables(spark, folder).user_snapshot)


def threshold_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The eight external scores as 0/1 classes at 0.5."""
    cols = [f"score_{i}" for i in range(1, 9)]
    return prep.threshold_classes(Tables(spark, folder).user_snapshot, cols)


def standardize_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Z-scores of the twelve numeric snapshot columns."""
    scored, _ = prep.standardize(Tables(spark, folder).user_snapshot)
    return scored


def index_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency index of every categorical snapshot value, with the one-hot width."""
    return FE.index_categories(Tables(spark, folder).user_snapshot)


def tokenize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-case white-space tokens of every snapshot token column."""
    return FE.tokenize(Tables(spark, folder).user_snapshot)


def hashed_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts per hash bucket (10,000 per column) of every snapshot token column."""
    return FE.hashed_term_counts(FE.tokenize(Tables(spark, folder).user_snapshot))


def tf_idf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Exact TF-IDF weight of every term of every snapshot token column."""
    return FE.tf_idf_weights(FE.tokenize(Tables(spark, folder).user_snapshot))


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric snapshot columns with missing values replaced by the exact lower median."""
    snap = Tables(spark, folder).user_snapshot
    return FE.impute(snap, FE.exact_lower_medians(snap, NUMERIC_COLUMNS))


def impute_median_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric snapshot columns with missing values replaced by an approximate median."""
    snap = Tables(spark, folder).user_snapshot
    return FE.impute(snap, FE.approx_medians(snap, NUMERIC_COLUMNS))


def one_hot_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Active one-hot slots of the 17 integer category codes, K+2 slots per column."""
    return FE.one_hot_codes(Tables(spark, folder).encoded_users)


def hashed_crosses(spark: SparkSession, folder: str) -> DataFrame:
    """Hashed slots of the 136 pairwise category-code crosses, 128 bins per pair."""
    return FE.hashed_crosses(Tables(spark, folder).encoded_users)


def category_cardinalities(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct count and embedding width of each categorical snapshot column."""
    return FE.category_cardinalities(Tables(spark, folder).user_snapshot)


def approx_category_cardinalities(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct count and embedding width of each categorical snapshot column."""
    return FE.category_cardinalities(Tables(spark, folder).user_snapshot, approx=True)


def approx_host_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Exact visits and approximate distinct users per normalised host over the whole visit log."""
    visits = one_per_key(Tables(spark, folder).host_visits
                         .select("visit_id", "uid", normalize_host(F.col("host")).alias("host")), "visit_id")
    return visits.groupBy("host").agg(F.count(F.lit(1)).alias("visits"),
                                      F.approx_count_distinct("uid", 0.01).cast("double").alias("users"))


# --------------------------------------------------------------------------- SQL statements

def _coalesce_list(cols, fill) -> str:
    return ", ".join(f"coalesce({c}, {fill}) AS {c}" for c in cols)


def _family_sql() -> dict:
    from ..spec import WIDE_FAMILY_RULES, family_of

    groups = {fam: [] for _, fam in WIDE_FAMILY_RULES}
    for c in SNAPSHOT_TOKEN_COLUMNS:
        fam = family_of(c, WIDE_FAMILY_RULES, default=None)
        if fam:
            groups[fam].append(f"coalesce({c}, '')")
    return {fam: "concat_ws(' ', " + ", ".join(m) + ")" for fam, m in groups.items()}


CLEAN_WIDE_SNAPSHOT_SQL = (
    "SELECT uid, "
    + ", ".join(f"{expr} AS {fam}" for fam, expr in _family_sql().items())
    + ", [coalesce(regged, 0), coalesce(ordered, 0), coalesce(paid, 0)] AS targets, "
    + _coalesce_list(NUMERIC_COLUMNS, "0.0")
    + " FROM user_snapshot"
)

_ENCODED_FAMILIES_SQL = """CASE
  WHEN col_name LIKE '%set\\_%' ESCAPE '\\' THEN 'insurances'
  WHEN col_name LIKE '%host\\_%' ESCAPE '\\' THEN 'hosts'
  WHEN col_name LIKE '%products\\_%' ESCAPE '\\' THEN 'products'
  WHEN col_name LIKE '%label\\_%' ESCAPE '\\' THEN 'labels'
  WHEN col_name LIKE '%keypress\\_%' ESCAPE '\\' THEN 'keypress'
  WHEN col_name LIKE '%rule\\_name\\_%' ESCAPE '\\' THEN 'rules'
  WHEN col_name LIKE '%semantic\\_%' ESCAPE '\\' THEN 'semantics'
  ELSE 'model_value' END"""

ROUTE_TOKEN_FAMILIES_SQL = f"""
WITH l AS (
  SELECT * FROM (SELECT uid, clicked_products_0009, called_products_0009, sms_sent_products_0009, keypress_30,
                  rule_name_30, semantic_30, set_all_ins_host_180, model_value FROM encoded_users)
  UNPIVOT INCLUDE NULLS (text FOR col_name IN (COLUMNS(* EXCLUDE (uid)))))
SELECT uid, col_name, {_ENCODED_FAMILIES_SQL} AS family, coalesce(text, '') AS text FROM l
"""

PARSE_NUMERIC_VECTORS_SQL = r"""
WITH b AS (SELECT uid, regexp_replace(regexp_replace(regexp_replace(numerical_features, '[\r\n]', ' ', 'g'),
                 '[\[\]]', '', 'g'), '^\s+|\s+$', '', 'g') AS body FROM encoded_users),
t AS (SELECT uid, CASE WHEN body = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(body, '\s+') END AS toks FROM b),
p AS (SELECT uid, list_transform(toks, lambda x:
        CASE WHEN regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(x AS DOUBLE)
             ELSE 0.0 END) AS v FROM t),
w AS (SELECT max(len(v)) AS width FROM p)
SELECT uid, list_concat(v, list_transform(range(greatest(width - len(v), 0)), lambda i: 0.0)) AS features FROM p, w
"""

PARSE_LABEL_VECTORS_SQL = r"""
SELECT uid, list_transform(string_split(regexp_replace(regexp_replace(label, '[\[\]]', '', 'g'),
        '^\s+|\s+$', '', 'g'), ' '), lambda x: CAST(x AS INTEGER)) AS labels
FROM encoded_users
"""

EXPLODE_TOKENS_SQL = """
SELECT uid, CAST(pos - 1 AS INTEGER) AS pos, token FROM (
  SELECT uid, unnest(string_split(clicked_products_0009, ' ')) AS token,
         generate_subscripts(string_split(clicked_products_0009, ' '), 1) AS pos
  FROM user_snapshot WHERE clicked_products_0009 IS NOT NULL)
"""

NON_NULL_COUNTS_SQL = """
SELECT * FROM (SELECT count(COLUMNS(*)) FROM user_snapshot) UNPIVOT (non_null FOR col_name IN (COLUMNS(*)))
"""

THRESHOLD_CLASSES_SQL = "SELECT uid, " + ", ".join(
    f"CASE WHEN score_{i} > 0.5 AND NOT isnan(score_{i}) THEN 1 ELSE 0 END AS class_{i}" for i in range(1, 9)
) + " FROM user_snapshot"

STANDARDIZE_NUMERIC_SQL = "WITH s AS (SELECT " + ", ".join(
    f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in NUMERIC_COLUMNS
) + " FROM user_snapshot) SELECT uid, " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}"
    for c in NUMERIC_COLUMNS
) + " FROM user_snapshot, s"

_CATEGORICAL_LONG_SQL = (
    "SELECT * FROM (SELECT uid, " + ", ".join(CATEGORICAL_COLUMNS) + " FROM user_snapshot) "
    "UNPIVOT INCLUDE NULLS (value FOR col_name IN (COLUMNS(* EXCLUDE (uid))))"
)

INDEX_CATEGORIES_SQL = f"""
WITH l AS ({_CATEGORICAL_LONG_SQL}),
c AS (SELECT col_name, value, count(*) AS freq FROM l WHERE value IS NOT NULL GROUP BY ALL),
i AS (SELECT col_name, value,
        CAST(row_number() OVER (PARTITION BY col_name ORDER BY freq DESC, value) - 1 AS INTEGER) AS idx FROM c),
k AS (SELECT col_name, CAST(count(*) AS INTEGER) AS k FROM i GROUP BY col_name)
SELECT l.uid, l.col_name, l.value, coalesce(i.idx, k.k) AS idx, k.k + 1 AS width
FROM l LEFT JOIN i ON i.col_name = l.col_name AND i.value = l.value JOIN k ON k.col_name = l.col_name
"""

_SNAPSHOT_TOKENS_LONG_SQL = (
    "SELECT * FROM (SELECT uid, " + ", ".join(SNAPSHOT_TOKEN_COLUMNS) + " FROM user_snapshot) "
    "UNPIVOT INCLUDE NULLS (text FOR col_name IN (COLUMNS(* EXCLUDE (uid))))"
)

# Tokens split at every single white-space character, trailing empty tokens dropped;
# a value without any white space is its own single token ('' gives ['']).
_JAVA_SPLIT = r"""CASE WHEN NOT regexp_matches(lower(t), '\s') THEN [lower(t)]
  WHEN regexp_replace(lower(t), '\s+$', '') = '' THEN []::VARCHAR[]
  ELSE regexp_split_to_array(regexp_replace(lower(t), '\s+$', ''), '\s') END"""

TOKENIZE_TEXT_SQL = f"""
WITH l AS (SELECT uid, col_name, coalesce(text, '') AS t FROM ({_SNAPSHOT_TOKENS_LONG_SQL}))
SELECT uid, col_name, {_JAVA_SPLIT} AS tokens FROM l
"""

TF_IDF_WEIGHTS_SQL = f"""
WITH l AS (SELECT uid, col_name, coalesce(text, '') AS t FROM ({_SNAPSHOT_TOKENS_LONG_SQL})),
k AS (SELECT uid, col_name, {_JAVA_SPLIT} AS tokens FROM l),
e AS (SELECT uid, col_name, unnest(tokens) AS term FROM k),
tf AS (SELECT uid, col_name, term, count(*) AS tf FROM e GROUP BY ALL),
d AS (SELECT col_name, term, count(*) AS df FROM tf GROUP BY ALL),
n AS (SELECT count(*) AS n FROM user_snapshot)
SELECT uid, tf.col_name, tf.term, tf, tf * ln((n + 1.0) / (df + 1.0)) AS weight
FROM tf JOIN d USING (col_name, term), n
"""

_PRESENT = "{c} IS NOT NULL AND NOT isnan({c}) AND {c} <> 0"

IMPUTE_MEDIAN_SQL = "WITH m AS (SELECT " + ", ".join(
    f"quantile_disc({c}, 0.5) FILTER (WHERE {_PRESENT.format(c=c)}) AS m_{c}" for c in NUMERIC_COLUMNS
) + " FROM user_snapshot) SELECT uid, " + ", ".join(
    f"CASE WHEN {_PRESENT.format(c=c)} THEN {c} ELSE m_{c} END AS {c}" for c in NUMERIC_COLUMNS
) + " FROM user_snapshot, m"

ONE_HOT_CODES_SQL = "WITH k AS (SELECT " + ", ".join(
    f"coalesce(max({c}) + 1, 0) AS k_{c}" for c in CATEGORICAL_COLUMNS
) + " FROM encoded_users), o AS (SELECT *, " + ", ".join(
    f"({' + '.join(['0'] + [f'k_{p} + 2' for p in CATEGORICAL_COLUMNS[:i]])}) AS o_{c}"
    for i, c in enumerate(CATEGORICAL_COLUMNS)
) + " FROM k) SELECT uid, [" + ", ".join(
    f"CAST(CASE WHEN {c} < 0 THEN o_{c} + k_{c} + 1 ELSE o_{c} + {c} END AS INTEGER)" for c in CATEGORICAL_COLUMNS
) + "] AS active, CAST(" + " + ".join(f"k_{c} + 2" for c in CATEGORICAL_COLUMNS) + " AS INTEGER) AS width FROM encoded_users, o"


def _crosses_sql() -> str:
    parts = []
    for p, (a, b) in enumerate(FE.cross_pairs(CATEGORICAL_COLUMNS)):
        key = f"CAST({a} AS VARCHAR) || '_' || CAST({b} AS VARCHAR)"
        parts.append(f"SELECT uid, {p} AS p, {key} AS cross_key FROM encoded_users")
    return " UNION ALL ".join(parts)


HASHED_CROSSES_SQL = f"""
WITH c AS ({_crosses_sql()})
SELECT uid, CAST(p AS INTEGER) AS p, cross_key,
  CAST(128 * p + (('0x' || substr(md5(cross_key), 1, 8))::BIGINT % 128) AS INTEGER) AS slot
FROM c
"""

CATEGORY_CARDINALITIES_SQL = f"""
WITH l AS ({_CATEGORICAL_LONG_SQL})
SELECT col_name, count(DISTINCT value) AS cardinality,
  CAST(floor(ln(1 + count(DISTINCT value))) + 1 AS INTEGER) AS embed_width
FROM l GROUP BY col_name
"""
