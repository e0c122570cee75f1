"""String and array column expressions used across the jobs.

All of them are built-in Spark SQL expressions, so they run inside whole-stage
code generation (or as interpreted higher-order functions for short arrays).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that carry a meaning in a Java regular expression.
REGEX_SPECIAL = set("\\^$.|?*+()[]{}")

# The ASCII punctuation characters removed before text vectorization.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def norm_label(col: Column) -> Column:
    """Trimmed, lower-cased label text: ``' Send '`` becomes ``'send'``."""
    return F.lower(strip_ws(col))


def normalize_host(col: Column) -> Column:
    """Trimmed, lower-cased host without a leading ``www.`` and without trailing dots."""
    h = F.lower(strip_ws(col))
    return F.regexp_replace(F.regexp_replace(h, r"^www\.", ""), r"\.+$", "")


def content_key(domain: Column, site_name: Column, sep: str = "|") -> Column:
    """``domain|site_name`` exactly as given; null when either side is null."""
    return F.concat(domain, F.lit(sep), site_name)


def threshold_class(p: Column, t: float = 0.5) -> Column:
    """1 when the probability is strictly above ``t``; null and NaN give 0."""
    return F.coalesce((F.nanvl(p, F.lit(0.0)) > F.lit(t)).cast("int"), F.lit(0))


def split_single_space(col: Column) -> Column:
    """Split on each single space, keeping empty tokens: ``'a  b'`` gives ``[a, '', b]``."""
    return F.split(col, " ", -1)


def lower_tokens(col: Column) -> Column:
    """Lower-case tokens split on single spaces with empty tokens dropped; null is no tokens."""
    return F.filter(F.split(F.lower(F.coalesce(col, F.lit(""))), " ", -1), lambda t: t != F.lit(""))


def ws_tokens(col: Column) -> Column:
    """Tokens of a trimmed string split on runs of white space; null or blank gives no tokens."""
    s = strip_ws(col)
    return F.when(F.coalesce(s, F.lit("")) == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(s, r"\s+", -1))


_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_numeric_tokens(col: Column) -> Column:
    """Bracketed number text to doubles: newlines become spaces, brackets and outer blanks go.

    Each token that is a decimal number becomes its value; ``nan``, junk and empty tokens become 0.
    """
    body = strip_ws(F.regexp_replace(F.regexp_replace(col, r"[\r\n]", " "), r"[\[\]]", ""))
    tokens = F.when(body == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(body, r"\s+", -1))
    return F.transform(
        tokens,
        lambda t: F.when(t.rlike(_DECIMAL), t.cast("double")).otherwise(F.lit(0.0)),
    )


def pad_doubles(arr: Column, width: int) -> Column:
    """Right-pad a double array with zeros to ``width`` (longer arrays are kept as they are)."""
    pad = F.array_repeat(F.lit(0.0), F.greatest(F.lit(width) - F.size(arr), F.lit(0)))
    return F.concat(arr, pad)


def parse_int_flags(col: Column) -> Column:
    """``'[1 0 0]'`` to ``[1, 0, 0]``; a token that is not an integer fails the job."""
    body = strip_ws(F.regexp_replace(col, r"[\[\]]", ""))
    return F.transform(F.split(body, " ", -1), lambda t: t.cast("int"))


def pad_ids(ids: Column, length: int) -> Column:
    """Keep the first ``length`` ids and right-pad with 0."""
    return F.slice(F.concat(ids, F.array_repeat(F.lit(0), F.lit(length))), 1, length)


def escape_regex(term: str) -> str:
    """A Java regular expression matching ``term`` literally."""
    return "".join("\\" + ch if ch in REGEX_SPECIAL else ch for ch in term)


def literal_alternation(terms) -> str:
    """Alternation of literal terms; at each position the earliest listed term that matches wins."""
    return "|".join(escape_regex(t) for t in terms)


def strip_punctuation(col: Column) -> Column:
    """Remove the ASCII punctuation characters, keeping every other character."""
    cls = "".join("\\" + ch if ch in "\\[]^-" else ch for ch in ASCII_PUNCTUATION)
    return F.regexp_replace(col, f"[{cls}]", "")


def round_half_up_text(x: Column, decimals: int = 1, suffix: str = "%") -> Column:
    """Number text with ``decimals`` places, halves rounded up (``12.25`` gives ``12.3``), plus a suffix."""
    rounded = F.round(x.cast("decimal(38,10)"), decimals)
    return F.concat(rounded.cast("string"), F.lit(suffix))
