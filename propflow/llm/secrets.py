"""Scan for leaked secrets: candidate strings, then a random forest that removes false positives."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propflow.llm.arrays import slabs
from propflow.llm.fitting import thinned
from propflow.session import cut_lineage

# A word of at least this many bytes with this many digits is a candidate wherever it stands.
LEAST_BYTES, LEAST_DIGITS = 16, 2
# Labelled findings that the forest is fitted on, at most; either label has up to half of them.
FIT_FINDINGS = 20_000
# English words that hint at a secret, or at none, when they stand in or before a candidate.
SECRET_WORDS = ("auth", "credential", "key", "passwd", "password", "private", "pwd", "secret", "token")
HARMLESS_WORDS = ("changeme", "checksum", "commit", "digest", "dummy", "example", "placeholder", "sample", "test", "uuid")
# What stands between a secret word and its value, in lower case: an assignment, or (the group) only white space.
_VALUE = re.compile(rb"(?:" + "|".join(SECRET_WORDS).encode() + rb""")(?:[\w.\-\[\]"'()]{0,40}\s*[:=]+>?\s*(?:(?:bearer|basic)\s+)?|(s?["'),.;]{0,3}\s+(?:is\s+)?))(?=\S)""")
# How keys of well-known services begin.
KEY_STARTS = r"AKIA|ASIA|ghp_|gho_|ghu_|ghs_|ghr_|github_pat_|glpat-|npm_|sk-|sk_|xox[a-z]-|AIza|ya29\.|eyJ"
_KEY = re.compile(KEY_STARTS.encode())
CANDIDATE = "doc_id long, start long, before string, candidate string"


def value_places(text: bytes) -> list[int]:
    """Where values of secret words and keys of well-known services start."""
    inside = lambda at, kind: at > 0 and kind(text[at - 1 : at])
    values = [m.end() for m in _VALUE.finditer(text.lower()) if m[1] is None or not inside(m.start(), bytes.isalpha)]
    return values + [m.start() for m in _KEY.finditer(text) if not inside(m.start(), bytes.isalnum)]


def find_candidates(docs: DataFrame) -> DataFrame:
    """Words that may be secrets, the two words before each, and the UTF-8 byte where it starts in its text.

    These are long words with digits and, of any length, values that are assigned to or follow a secret
    word and keys that begin like those of well-known services.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column("doc_id").to_pylist(), []
            for lo, _, words in slabs(batch.column("text")):
                digits = np.append(0, np.cumsum((words.data >= 48) & (words.data < 58)))
                likely = (words.ends - words.starts >= LEAST_BYTES) & (digits[words.ends] - digits[words.starts] >= LEAST_DIGITS)
                for a, b in zip(words.offsets[:-1], words.offsets[1:]):
                    places = value_places(words.data[a:b].tobytes())
                    if places:
                        likely[np.searchsorted(words.ends, a + np.array(places), "right")] = True
                for w in np.flatnonzero(likely):
                    doc = int(np.searchsorted(words.bounds, w, "right")) - 1
                    text = lambda a, b: words.data[a:b].tobytes().decode()
                    before = max(w - 2, words.bounds[doc])
                    rows.append((ids[lo + doc], int(words.starts[w] - words.offsets[doc]), text(words.starts[before], words.starts[w]), text(words.starts[w], words.ends[w])))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string(), pa.string()))], ["doc_id", "start", "before", "candidate"])

    return docs.select("doc_id", "text").mapInArrow(find, CANDIDATE)


def describe(found: DataFrame) -> DataFrame:
    """The forest's inputs: length, character transitions, dictionary coverage, path and neighbouring words."""
    word, before = F.col("candidate"), F.lower("before")
    bare = F.regexp_replace(word, r"(?<![^\p{L}\p{N}])[^\p{L}\p{N}]++$", "")
    value = F.regexp_extract(bare, r"(?<![^=:\"'])[^=:\"']*+$", 0)
    length = F.greatest(F.length(value), F.lit(1))
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    hints = lambda words: "(" + "|".join(words) + ")"
    inputs = {
        "length": F.length(value).cast("double"),
        "to_digit": count(value, "[A-Za-z](?=[0-9])") / length,
        "to_letter": count(value, "[0-9](?=[A-Za-z])") / length,
        "case_change": count(value, "[a-z](?=[A-Z])|[A-Z](?=[a-z])") / length,
        "repeats": count(value, r"(.)(?=\1)") / length,
        "hex": count(value, "[0-9a-f]") / length,
        "upper": count(value, "[A-Z]") / length,
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / length,
        "dictionary": F.length(F.regexp_replace(value, "[^A-Za-z]|(?i)[bcdfghjklmnpqrstvwxz]{3,}", "")) / length,
        "path": count(word, r"[/\\]|\.[a-z]{2,4}\b|@"),
        "dashes": count(value, "-"),
        "known": count(word, rf"(?<![A-Za-z0-9])(?:{KEY_STARTS})"),
        "assigned": count(F.concat("before", word), "[=:]"),
        "secret_words": count(F.concat(before, F.lower(word)), hints(SECRET_WORDS)),
        "harmless_words": count(F.concat(before, F.lower(word)), hints(HARMLESS_WORDS)),
    }
    return found.withColumns({f"_{k}": v.cast("double") for k, v in inputs.items()})


INPUTS = [f"_{k}" for k in ("length", "to_digit", "to_letter", "case_change", "repeats", "hex", "upper", "distinct", "dictionary", "path", "dashes", "known", "assigned", "secret_words", "harmless_words")]


def fit_filter(findings: DataFrame) -> PipelineModel:
    """Fit the forest on labelled findings ``before, candidate, label`` (1: a real secret); both labels must occur."""
    chance = F.xxhash64("candidate", "before", "row")
    rows = thinned(findings.withColumn("row", F.monotonically_increasing_id()), chance, FIT_FINDINGS // 2)
    rows = rows.withColumn("place", F.row_number().over(Window.partitionBy("label").orderBy(chance))).filter(F.col("place") <= FIT_FINDINGS // 2)
    forest = RandomForestClassifier(featuresCol="_inputs", labelCol="label", numTrees=40, maxDepth=6, seed=5, probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_prediction")
    return Pipeline(stages=[VectorAssembler(inputCols=INPUTS, outputCol="_inputs"), forest]).fit(describe(rows).withColumn("label", F.col("label").cast("double")))


def scan_secrets(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Every candidate of every whole text with the forest's probability that it is a secret.

    Returns ``doc_id, start, candidate, score, secret``; ``start`` is a byte offset and ``secret`` means a
    score of at least 0.5.  ``findings`` are labelled ones, ``before, candidate, label``; without both labels nothing can be
    learned, and every score is 0.  Null and empty texts have no candidates; repeated rows are scanned again.
    """
    known = findings.select("before", "candidate", F.col("label").cast("int").alias("label")).dropna(subset=["candidate", "label"]).fillna("", ["before"])
    known = cut_lineage(docs.sparkSession, known, "findings")
    scored, score = find_candidates(docs), F.lit(0.0)
    if known.agg(F.count_distinct("label")).first()[0] > 1:
        scored, score = fit_filter(known).transform(describe(scored)), vector_to_array("_probability")[1]
    return scored.select("doc_id", "start", "candidate", score.alias("score"), (score >= 0.5).alias("secret"))
