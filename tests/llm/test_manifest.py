"""The manifest of a dataset against trees built level by level in memory, on rows made up for the tests."""

from hashlib import sha256
from itertools import groupby

from pyspark.sql import functions as F

from propflow.llm.manifest import fold_proof, merkle_manifest, proof_digest, record_digest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, digest string, tree string, place long"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf_of(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def build(leaves):
    """Root of the tree over some leaves and each leaf's siblings as ``(left, right)`` pairs."""
    level, siblings, at = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(level) > 1:
        for i, place in enumerate(at):
            lo = place // 8 * 8
            siblings[i].append(("".join(level[lo:place]), "".join(level[place + 1:lo + 8])))
        level = [digest("".join(level[i:i + 8])) for i in range(0, len(level), 8)]
        at = [place // 8 for place in at]
    return level[0], siblings


def expected(rows):
    name = lambda r: b"" if r[2] is None else b"+" + r[2].encode()
    key = lambda r: (name(r), r[0] is not None, r[0] or 0, leaf_of(r))
    trees = [[leaf_of(r) for r in g] for _, g in groupby(sorted(rows, key=key), name)]
    built = [build(t) for t in trees]
    root, crown = build([r for r, _ in built])
    keys = iter(sorted(rows, key=key))
    return [(next(keys)[0], leaf, subroot, root, digest("".join(a + b for a, b in own + upper))) for leaves, (subroot, siblings), upper in zip(trees, built, crown) for leaf, own in zip(leaves, siblings)]


def made_up_rows():
    sizes = {"de": 513, "en": 700, "é": 1, "": 9, None: 65, **{f"x{i}": 1 + i for i in range(9)}}
    rows = [(i * 31 % 5000, [None, "web"][i % 2], lang, i if i % 5 else None, None if i % 7 == 3 else f"Text {lang} É {i}" * (i % 4), "x", "x", 1) for lang, n in sizes.items() for i in range(n)]
    return rows + rows[:3] + [(None, None, "en", None, None, None, None, None), (None, None, "en", None, "Other", None, None, None)]


def test_manifest_equals_trees_in_memory(spark):
    rows = made_up_rows()
    records = spark.createDataFrame(rows, SCHEMA).repartition(7)
    want = sorted(expected(rows), key=repr)
    for levels in (4, 1):  # the second cuts every tree into blocks of eight nodes
        found = merkle_manifest(spark, records, block_levels=levels)
        got = found.select("doc_id", "leaf", "subroot", "root", proof_digest("proof"), fold_proof("leaf", "proof").alias("folded")).collect()
        assert sorted((tuple(r)[:5] for r in got), key=repr) == want
        assert {r.folded for r in got} == {want[0][3]}


def test_changed_records_do_not_verify(spark):
    records = spark.createDataFrame([(i, "a", "en", 1, f"Text {i}") for i in range(20)] + [(99, "a", "de", 1, None)], "doc_id long, source string, lang string, n_chars int, text string")
    changed = record_digest("doc_id", "source", "lang", "n_chars", F.when(F.col("doc_id") == 7, "text 7").otherwise(F.col("text")))
    found = merkle_manifest(spark, records.withColumn("now", changed), keep=["now"])
    assert [r.doc_id for r in found.filter(fold_proof("now", "proof") != F.col("root")).collect()] == [7]


def test_manifest_of_one_record_and_of_none(spark):
    one = spark.createDataFrame([(5, None, None, None, None)], "doc_id long, source string, lang string, n_chars int, text string")
    row = merkle_manifest(spark, one).first()
    assert row.leaf == row.subroot == row.root == leaf_of((5, None, None, None, None)) and row.proof == []
    assert merkle_manifest(spark, one.filter("doc_id = 0")).collect() == []
