"""Cleaning, projection, long-format and small aggregate operators of the wide tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import pad_doubles, parse_numeric_tokens, split_single_space, strip_ws, threshold_class
from ..spec import (
    CATEGORICAL_COLUMNS, ENCODED_TOKEN_COLUMNS, FAMILY_RULES, NUMERIC_COLUMNS, SNAPSHOT_TOKEN_COLUMNS,
    TARGET_COLUMNS, WIDE_FAMILY_RULES, family_of, require_columns,
)


def project(df: DataFrame, keep=None, drop=(), rename=None) -> DataFrame:
    """Select ``keep`` (all when None), drop names (absent ones ignored), then rename."""
    out = df.select(*keep) if keep is not None else df
    out = out.drop(*[c for c in drop if c in out.columns])
    return out.withColumnsRenamed(rename) if rename else out


def cast_text(df: DataFrame, cols, null_as: str = "") -> DataFrame:
    """Cast text features to strings with missing spelled ``null_as`` (one projection for all columns)."""
    return df.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit(null_as)) for c in cols})


def fill_missing(df: DataFrame, text=(), numeric=()) -> DataFrame:
    """Empty string for missing text, 0 for missing numbers (NaN included)."""
    fills = {c: F.coalesce(F.col(c), F.lit("")) for c in text}
    fills.update({c: F.coalesce(F.nanvl(F.col(c), F.lit(0.0)) if dict(df.dtypes)[c] in ("double", "float")
                                else F.col(c), F.lit(0)) for c in numeric})
    return df.withColumns(fills)


def family_texts(cols, rules=WIDE_FAMILY_RULES) -> dict[str, Column]:
    """Space-joined family texts: each column goes to the first family whose substring its name contains."""
    groups: dict[str, list[str]] = {fam: [] for _, fam in rules}
    for c in cols:
        fam = family_of(c, rules, default=None)
        if fam is not None:
            groups[fam].append(c)
    return {fam: (F.concat_ws(" ", *[F.col(c) for c in members]) if members else F.lit(""))
            for fam, members in groups.items()}


def pack_targets(cols=TARGET_COLUMNS) -> Column:
    """The target flags as one int array, null as 0."""
    return F.array(*[F.coalesce(F.col(c).cast("int"), F.lit(0)) for c in cols])


def clean_wide_snapshot(snapshot: DataFrame) -> DataFrame:
    """Token columns with '' for null, numbers with 0 for null, family texts joined, targets packed."""
    require_columns(snapshot, ("uid", *SNAPSHOT_TOKEN_COLUMNS, *NUMERIC_COLUMNS, *TARGET_COLUMNS))
    cleaned = snapshot.withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in SNAPSHOT_TOKEN_COLUMNS})
    fams = family_texts(SNAPSHOT_TOKEN_COLUMNS)
    return cleaned.select(
        "uid", *[v.alias(k) for k, v in fams.items()],
        pack_targets().alias("targets"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in NUMERIC_COLUMNS])


def family_expr(col_name: Column, cols, rules=FAMILY_RULES) -> Column:
    """Family of each token column name, as a literal lookup over the known columns."""
    expr = None
    for c in cols:
        fam = family_of(c, rules)
        expr = F.when(col_name == F.lit(c), F.lit(fam)) if expr is None else expr.when(col_name == F.lit(c), F.lit(fam))
    return expr


def long_tokens(df: DataFrame, key: str, cols, null_as: str | None = "") -> DataFrame:
    """One row per (key, col_name) holding the column's text (``null_as`` for null when given)."""
    out = df.select(key, *[F.col(c).cast("string").alias(c) for c in cols]).unpivot(key, list(cols), "col_name", "text")
    if null_as is not None:
        out = out.withColumn("text", F.coalesce(F.col("text"), F.lit(null_as)))
    return out


def route_token_families(df: DataFrame, key: str = "uid", cols=ENCODED_TOKEN_COLUMNS) -> DataFrame:
    """Long table ``(key, col_name, family, text)`` of every token column, null text as ''."""
    long = long_tokens(df, key, cols)
    return long.select(key, "col_name", family_expr(F.col("col_name"), cols).alias("family"), "text")


def parse_numeric_vectors(df: DataFrame, col: str = "numerical_features", key: str = "uid",
                          out: str = "features", width: int | None = None, keep=()) -> DataFrame:
    """Bracketed number strings to zero-padded double arrays of the table's longest row width, after ``keep``."""
    parsed = df.select(key, *keep, parse_numeric_tokens(F.col(col)).alias(out))
    if width is None:
        width = parsed.agg(F.max(F.size(out))).first()[0] or 0
    return parsed.withColumn(out, pad_doubles(F.col(out), width))


def parse_label_vectors(df: DataFrame, col: str = "label", key: str = "uid", out: str = "labels") -> DataFrame:
    """``'[1 0 0]'`` strings to int arrays; a non-integer token raises an error."""
    body = strip_ws(F.regexp_replace(F.col(col), r"[\[\]]", ""))
    ints = F.transform(split_single_space(body), lambda t: F.when(t.rlike(r"^[+-]?[0-9]+$"), t.cast("int"))
                       .otherwise(F.raise_error(F.concat(F.lit("not an integer flag: "), t)).cast("int")))
    return df.select(key, ints.alias(out))


def explode_tokens(df: DataFrame, col: str, key: str = "uid") -> DataFrame:
    """One row per token position; null rows dropped, split on single spaces, case and empties kept."""
    return (df.filter(F.col(col).isNotNull())
            .select(key, F.posexplode(split_single_space(F.col(col))).alias("pos", "token")))


def non_null_counts(df: DataFrame) -> DataFrame:
    """Non-null count of every column, in one aggregation pass."""
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in df.columns])
    return counts.unpivot([], df.columns, "col_name", "non_null")


def threshold_classes(df: DataFrame, cols, t: float = 0.5, key: str = "uid", prefix: str = "class_") -> DataFrame:
    """0/1 class per probability column, strictly above ``t``; null and NaN give 0."""
    return df.select(key, *[threshold_class(F.col(c), t).alias(prefix + c.split("_")[-1]) for c in cols])


def attach_by_key(base: DataFrame, derived: DataFrame, key="uid") -> DataFrame:
    """Derived columns put back on their rows; rows without a result get nulls."""
    return base.join(derived, key, "left")


def latest_per_key(df: DataFrame, key: str, order_cols) -> DataFrame:
    """The row with the greatest ``order_cols`` per key (a later write overwrites an earlier one)."""
    others = [c for c in df.columns if c != key]
    best = F.max(F.struct(*[F.col(c) for c in order_cols], *[F.col(c).alias(f"_v_{c}") for c in others]))
    return df.groupBy(key).agg(best.alias("_b")).select(key, *[F.col(f"_b._v_{c}").alias(c) for c in others])


def standardize(df: DataFrame, cols=NUMERIC_COLUMNS, key: str = "uid", stats: dict | None = None):
    """Z-scores with means and population deviations over non-null values; sd 0 gives 0.

    Returns ``(scored, stats)``; ``stats`` maps a column to ``(mean, sd)`` and can be saved and reused.
    """
    if stats is None:
        row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
        stats = {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}
    exprs = []
    for c in cols:
        mean, sd = stats[c]
        if mean is None:
            exprs.append(F.col(c).cast("double").alias(c))
        elif sd is None or sd == 0:
            exprs.append(F.when(F.col(c).isNotNull(), F.lit(0.0)).alias(c))
        else:
            exprs.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(c))
    return df.select(key, *exprs), stats


def categorical_long(df: DataFrame, cols=CATEGORICAL_COLUMNS, key: str = "uid") -> DataFrame:
    """``(key, col_name, value)`` rows of the categorical columns, nulls kept."""
    return long_tokens(df, key, cols, null_as=None).withColumnRenamed("text", "value")
