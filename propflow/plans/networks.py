"""Training jobs of the conversion networks: one preparation of ``encoded_users``, five designs.

Each job saves vocabularies, weights, the loss of every epoch and the test metrics under ``out`` and
returns the probabilities of the held-out users.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features, metrics, prep, vocab
from ..operators import networks as N
from ..session import cut_lineage, work_path
from ..sources import store
from ..sources.tables import Tables
from ..spec import CATEGORICAL_COLUMNS, DATED_LENGTH, DATED_PRODUCTS, ENCODED_LENGTHS, TARGET_COLUMNS, family_of
from .sequences import encode_sequence_inputs

NUMBERS = 32


def _scaling(rows: DataFrame) -> list[tuple[float, float]]:
    """Mean and deviation of each number over the training rows."""
    x = F.col("numbers")
    stats = rows.filter("split = 'train'").agg(*[F.struct(F.avg(x[i]).alias("m"), F.stddev_pop(x[i]).alias("s")).alias(f"n{i}") for i in range(NUMBERS)]).first()
    return [(m or 0.0, s or 1.0) for m, s in stats]


def _scaled(rows: DataFrame, scaling: list[tuple[float, float]]) -> DataFrame:
    """Numbers as z-scores, kept within 5 deviations."""
    x = F.col("numbers")
    return rows.withColumn("numbers", F.array(*[F.greatest(F.lit(-5.0), F.least(F.lit(5.0), (x[i] - F.lit(m)) / F.lit(s))) for i, (m, s) in enumerate(scaling)]))


def _joined_ids(sequences: DataFrame, lengths: dict[str, int]) -> DataFrame:
    """The ids of all token columns of a user in one array."""
    own = [F.coalesce(F.max(F.when(F.col("col_name") == c, F.col("ids"))), F.array_repeat(F.lit(0), n)) for c, n in lengths.items()]
    return sequences.groupBy("uid").agg(F.concat(*own).alias("ids"))


def _coded(users: DataFrame, sizes: list[int], crosses: bool) -> DataFrame:
    """Category codes, and with ``crosses`` one-hot slots.  Codes that are negative, missing or unseen in training share the one after the last.

    Joins merge this table: the planner judges it by the columns read, not by the slots made of them, and would broadcast it.
    """
    seen = users.withColumns({c: F.when(F.col(c) < k, F.col(c)) for c, k in zip(CATEGORICAL_COLUMNS, sizes)})
    codes = F.array(*[F.when(F.col(c) >= 0, F.col(c)).otherwise(F.lit(k)).cast("int") for c, k in zip(CATEGORICAL_COLUMNS, sizes)])
    if not crosses:
        return seen.select("uid", codes.alias("codes")).hint("merge")
    active, width = features.one_hot_slots(sizes)
    missing = F.transform(active, lambda s: F.coalesce(s, F.lit(width - 1)))
    return seen.select("uid", codes.alias("codes"), F.concat(missing, F.transform(features.cross_slots(), lambda s: s + width)).alias("slots")).hint("merge")


def with_dated_products(users: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Add the snapshot's products as ``dated_NAME`` and their dates; users that it lacks get null."""
    columns = [F.col(c).alias(f"dated_{c}") for c in DATED_PRODUCTS] + [F.col(d) for d in DATED_PRODUCTS.values()]
    return users.join(snapshot.select("uid", *columns), "uid", "left")


def _users(spark: SparkSession, folder: str, dated: bool) -> tuple[DataFrame, dict[str, int]]:
    """The users and the length of each of their token columns."""
    tables = Tables(spark, folder)
    if not dated:
        return tables.encoded_users, dict(ENCODED_LENGTHS)
    users = cut_lineage(spark, with_dated_products(tables.encoded_users, tables.user_snapshot), "dated-products")
    return users, ENCODED_LENGTHS | {c: DATED_LENGTH for product, date in DATED_PRODUCTS.items() for c in (f"dated_{product}", date)}


def prepare(spark: SparkSession, folder: str, out: str, crosses: bool, dated: bool = False) -> tuple[DataFrame, N.Inputs, dict]:
    """One stored row per user with ids, codes, numbers, flags and split; and what scoring must know to prepare users alike.

    With ``crosses`` it has one-hot slots too, with ``dated`` also products and dates, position by position.
    """
    users, lengths = _users(spark, folder, dated)
    encode_sequence_inputs(spark, folder, out, users, lengths)
    ids = _joined_ids(spark.read.parquet(f"{out}/sequences"), lengths)
    sizes = features.code_sizes(users)
    slots = features.one_hot_slots(sizes)[1] + features.CROSS_BINS * len(features.cross_pairs()) if crosses else 0
    dense = spark.read.parquet(f"{out}/dense").select("uid", "split", F.col("features").alias("numbers"), "labels")
    rows = N.pack_arrays(N.pack_arrays(dense, NUMBERS, "numbers", "double"), len(TARGET_COLUMNS), "labels", "int")
    scaling = _scaling(rows)
    rows = _scaled(rows, scaling).withColumn("holdout", F.pmod(F.xxhash64("uid", F.lit("holdout")), F.lit(5)) == 0)
    rows.join(_coded(users, sizes, crosses), "uid").join(ids, "uid").write.parquet(f"{out}/inputs")
    vocabulary = {r["family"]: r["n"] for r in store.load_vocabulary(spark, f"{out}/vocabulary").groupBy("family").agg((F.max("token_id") + 1).alias("n")).collect()}
    sequences = tuple((family_of(c), n) for c, n in lengths.items())
    aligned = tuple((i, i + 1) for i in range(len(ENCODED_LENGTHS), len(lengths), 2))
    families = {f: (n := vocabulary.get(f, 2), features.embed_width(n, 2)) for f, _ in sequences}
    inputs = N.Inputs(sequences, families, tuple((k + 1, features.embed_width(k)) for k in sizes), NUMBERS, slots, aligned)
    return spark.read.parquet(f"{out}/inputs"), inputs, {"sizes": sizes, "scaling": scaling, "dated": dated}


def train_network(spark: SparkSession, folder: str, design: N.Design, name: str, out: str | None = None, dated: bool = False, **fitting) -> DataFrame:
    """Prepare the inputs, train ``design`` with early stopping and score the test users; ``fitting`` goes to ``fit``."""
    out = out or work_path(spark, name)
    rows, inputs, preparation = prepare(spark, folder, out, design.wide, dated)
    network = N.Network(inputs, design)
    weights, history = N.fit(rows.filter("split = 'train'"), network, **fitting)
    store.save_weights(spark, weights, f"{out}/model", {"network": name, "hash": "md5_32" if design.wide else None, "inputs": asdict(inputs), "design": asdict(design), **preparation})
    spark.createDataFrame(history, "epoch int, training_loss double, validation_loss double, rate double").coalesce(1).write.parquet(f"{out}/history")
    N.predict(rows.filter("split = 'test'"), network, weights, list(TARGET_COLUMNS)).write.parquet(f"{out}/predictions")
    found = spark.read.parquet(f"{out}/predictions")
    heads = [(t, f"y_{t}", f"p_{t}") for t in TARGET_COLUMNS]
    loss = metrics.log_loss(found, heads).first()["log_loss"]
    report = metrics.binary_accuracy(found, heads).join(metrics.roc_auc(found, heads), "head").withColumn("log_loss", F.lit(loss).cast("double"))
    if design.focal:
        focal = metrics.focal_loss(found, heads, *design.focal).first()["focal_loss"]
        report = report.withColumn("focal_loss", F.lit(focal).cast("double"))
    report.coalesce(1).write.parquet(f"{out}/metrics")
    return found.select("uid", *[f"p_{t}" for t in TARGET_COLUMNS])


def score_with_network(spark: SparkSession, folder: str, model_dir: str) -> DataFrame:
    """Probabilities of all users of ``folder`` by a saved network, with the vocabularies and scaling of its training.

    Nothing is fitted, labels are not read, and a ``model_dir`` without a network is an error.
    """
    weights, meta = store.load_weights(spark, f"{model_dir}/model")
    index = store.load_vocabulary(spark, f"{model_dir}/vocabulary")
    network = N.Network(N.Inputs(**meta["inputs"]), N.Design(**meta["design"]))
    users, lengths = _users(spark, folder, meta["dated"])
    ids = _joined_ids(vocab.encode_sequences(users, index, tuple(lengths), lengths=lengths), lengths)
    numbers = prep.parse_numeric_vectors(users).select("uid", F.col("features").alias("numbers"))
    numbers = _scaled(N.pack_arrays(numbers, NUMBERS, "numbers", "double"), meta["scaling"])
    rows = numbers.join(_coded(users, meta["sizes"], network.design.wide), "uid").join(ids, "uid")
    return N.predict(rows, network, {k: v.astype("float32") for k, v in weights.items()}, list(TARGET_COLUMNS))


def train_then_score_fm_heads(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Train and save the factorization machine, then score every user from the saved files only."""
    out = out or work_path(spark, "fm-heads")
    train_fm_heads(spark, folder, out)
    return score_with_network(spark, folder, out)


def train_fm_heads(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """A factorization machine with 5 factors, whose logit feeds all heads."""
    return train_network(spark, folder, N.Design(factors=5), "fm-heads", out)


def train_wide_deep(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """A linear part over one-hot codes and hashed crosses beside a tower."""
    return train_network(spark, folder, N.Design(tower=(256, 128, 64, 8), wide=True), "wide-deep", out)


def train_deepfm(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """A factorization machine with 16 factors beside a tower on the same embeddings."""
    return train_network(spark, folder, N.Design(factors=16, tower=(1024, 512, 256), dropout=0.1), "deepfm", out)


def train_cross_network(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Three cross layers beside a tower; the heads read both."""
    return train_network(spark, folder, N.Design(crosses=3, tower=(1024, 512, 256), joined=True, dropout=0.1), "cross-network", out)


def train_stacked_deepfm(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Three factorization layers beside a tower, over products joined with their dates, by focal loss.

    ``encoded_users`` has no dates, so dated products come from ``user_snapshot``.
    """
    design = N.Design(factors=2, stack=(100, 80, 50), tower=(200, 100, 100, 50), joined=True, focal=(0.5, 3.0), dropout=0.1)
    return train_network(spark, folder, design, "stacked-deepfm", out, dated=True, patience=8, rate=0.005, batch_rows=8192)
