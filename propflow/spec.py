"""Column roles of the input tables.

The wide snapshot and the encoded neural input carry their roles by name.
These lists are the schema contract of the feature and model jobs; every job
validates its input against them before doing any work.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

# The twelve numeric columns of the wide snapshot.
NUMERIC_COLUMNS = (
    "city_level", "new_age", "active_duration", "avg_price",
    "score_1", "score_2", "score_3", "score_4", "score_5", "score_6", "score_7", "score_8",
)

# The seventeen categorical columns, in schema order.
CATEGORICAL_COLUMNS = (
    "phone_model", "browser_family", "os_family", "device_brand", "city_code", "province_code",
    "sex", "hashouse", "social", "overdue", "tax", "married", "benke", "kid", "income",
    "consumption", "shebao",
)

# The eighteen space-separated token columns of the wide snapshot, in schema order.
SNAPSHOT_TOKEN_COLUMNS = (
    "host_0009", "host_date_0009", "host_fre_0009",
    "host_1019", "host_date_1019", "host_fre_1019",
    "label_0009",
    "clicked_products_0009", "clicked_products_date_0009",
    "sms_sent_products_0009", "sms_sent_products_date_0009",
    "called_products_0009", "called_products_date_0009",
    "keypress_30", "rule_name_30", "semantic_30", "set_all_ins_host_180", "model_value",
)

# The eight token columns of the encoded neural input, in schema order.
ENCODED_TOKEN_COLUMNS = (
    "clicked_products_0009", "called_products_0009", "sms_sent_products_0009",
    "keypress_30", "rule_name_30", "semantic_30", "set_all_ins_host_180", "model_value",
)

# The token columns encoded for sequence models, in the order they are fed.
SEQUENCE_COLUMNS = (
    "clicked_products_0009", "sms_sent_products_0009", "called_products_0009",
    "keypress_30", "rule_name_30", "semantic_30", "set_all_ins_host_180", "model_value",
)

TARGET_COLUMNS = ("regged", "ordered", "paid")

# Vocabulary family of a token column: the first substring that the column name
# contains decides, in this order; names matching none form "model_value".
FAMILY_RULES = (
    ("set_", "insurances"),
    ("host_", "hosts"),
    ("products_", "products"),
    ("label_", "labels"),
    ("keypress_", "keypress"),
    ("rule_name_", "rules"),
    ("semantic_", "semantics"),
)
DEFAULT_FAMILY = "model_value"

# Families of the encoded neural input, in a stable report order.
ENCODED_FAMILIES = ("products", "keypress", "rules", "semantics", "insurances", "model_value")

# Family texts of the cleaned wide table: substring -> family, first match wins.
WIDE_FAMILY_RULES = (
    ("host_", "hosts"),
    ("products_", "products"),
    ("label_", "labels"),
    ("keypress_", "keypress"),
    ("rule_name_", "rules"),
    ("semantic_", "semantics"),
)

# Padded sequence length per encoded column; columns not listed use DEFAULT_SEQUENCE_LENGTH.
SEQUENCE_LENGTHS = {
    "called_products_0009": 10,
    "sms_sent_products_0009": 10,
    "set_all_ins_host_180": 5,
}
DEFAULT_SEQUENCE_LENGTH = 3
ENCODED_LENGTHS = {c: SEQUENCE_LENGTHS.get(c, DEFAULT_SEQUENCE_LENGTH) for c in ENCODED_TOKEN_COLUMNS}

# Products of the wide snapshot, each with the column that holds the date of every product.
DATED_PRODUCTS = {f"{a}_products_0009": f"{a}_products_date_0009" for a in ("clicked", "sms_sent", "called")}
DATED_LENGTH = 10

# Snapshot columns whose tokens belong together position by position: items, their dates and, for hosts, visits.
HISTORY_GROUPS = (*((f"host_{b}", f"host_date_{b}", f"host_fre_{b}") for b in ("0009", "1019")), *DATED_PRODUCTS.items())
HISTORY_LENGTHS = {c: 3 if c.startswith("clicked") else 10 for group in HISTORY_GROUPS for c in group}

# Marketing touch vocabularies.
TOUCH_ACTIONS = ("send", "click", "call", "pick", "call_send", "call_click")
PRODUCT_LINES = ("insure", "loan")

# Host visit categories; "all" counts every visit.
VISIT_CATEGORIES = ("ins", "loan", "credit", "car", "pro", "edu", "inv", "health")

FUNNEL_STAGES = ("regged", "ordered", "paid")


def family_of(column: str, rules=FAMILY_RULES, default: str | None = DEFAULT_FAMILY) -> str | None:
    """Family of a token column by the first matching substring rule."""
    for needle, family in rules:
        if needle in column:
            return family
    return default


def sequence_length(column: str) -> int:
    return SEQUENCE_LENGTHS.get(column, DEFAULT_SEQUENCE_LENGTH)


@dataclass(frozen=True)
class FeatureSpec:
    """Roles of the wide-table columns used by the tree feature transform; ``missing_number`` counts as missing, like null."""

    key: str = "uid"
    numeric: tuple[str, ...] = NUMERIC_COLUMNS
    categorical: tuple[str, ...] = CATEGORICAL_COLUMNS
    text: tuple[str, ...] = SNAPSHOT_TOKEN_COLUMNS
    targets: tuple[str, ...] = TARGET_COLUMNS
    hash_buckets: int = 10_000
    missing_number: float = 0.0
    extra: dict = field(default_factory=dict)

    def validate(self, df: DataFrame) -> None:
        """Fail fast when a role column is missing or has the wrong kind of type."""
        types = dict(df.dtypes)
        missing = [c for c in (self.key, *self.numeric, *self.categorical, *self.text) if c not in types]
        if missing:
            raise ValueError(f"input lacks columns: {missing}")
        bad_numeric = [c for c in self.numeric if types[c] not in ("double", "float", "int", "bigint")]
        bad_text = [c for c in (*self.categorical, *self.text) if types[c] != "string"]
        if bad_numeric or bad_text:
            raise TypeError(f"wrong column types: numeric {bad_numeric}, text {bad_text}")


def require_columns(df: DataFrame, columns) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks columns: {missing}")
