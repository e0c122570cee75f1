"""Domain labelling and page extraction jobs, with SQL statements of the same results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import labelling as L
from ..operators import splits
from ..operators import web as W
from ..session import cut_lineage, work_path
from ..sources.tables import Tables
from ..sources.text import read_terms, write_csv, write_lines


def content_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct domain rows with their content key and copy count."""
    return L.content_keys(Tables(spark, folder).site_domains)


def taxonomy_string(spark: SparkSession, folder: str) -> DataFrame:
    """The taxonomy as one bar-joined string, as inserted into prompts."""
    return L.taxonomy_string(Tables(spark, folder).taxonomy_terms)


def taxonomy_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the taxonomy as a headerless UTF-8 line file in line order, then load it back.

    Loading drops lines that are blank after trimming and keeps the others exactly, numbered from 1.
    """
    path = work_path(spark, "taxonomy-file")
    write_lines(Tables(spark, folder).taxonomy_terms, "term", "line_no", path)
    return read_terms(spark, path)


def build_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """One classification prompt per distinct content key."""
    t = Tables(spark, folder)
    terms = "|".join(L.taxonomy_terms(t.taxonomy_terms))
    return L.build_prompts(L.content_keys(t.site_domains), terms)


def latest_answer_per_content(spark: SparkSession, folder: str) -> DataFrame:
    """The last stored model answer per content key, with the number of answers."""
    return L.latest_answers(Tables(spark, folder).model_answers)


def extract_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Taxonomy terms found in every stored answer, normalised into a sorted bar-joined set."""
    t = Tables(spark, folder)
    return L.extract_categories(t.model_answers, L.taxonomy_terms(t.taxonomy_terms))


def label_site_domains(spark: SparkSession, folder: str, client_factory=None, answers_out: str | None = None) -> DataFrame:
    """Categories of every distinct domain key from its latest stored model answer.

    With a ``client_factory`` the contents without a stored answer are asked and their answers appended
    to ``answers_out``; a restart with the same path asks only for what is missing.  Without a client,
    such contents keep a null result.  The labelled table is written to the shared folder and read back.
    """
    t = Tables(spark, folder)
    labels = L.label_domains(t.site_domains, t.taxonomy_terms, t.model_answers, client_factory, answers_out)
    return cut_lineage(spark, labels, "domain-labels")


def category_host_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Visits and distinct users per taxonomy category over the host visit log."""
    t = Tables(spark, folder)
    labels = L.label_domains(t.site_domains, t.taxonomy_terms, t.model_answers)
    return L.category_host_visits(labels, t.site_domains, t.host_visits)


def hosts_to_label(spark: SparkSession, folder: str) -> DataFrame:
    """Visited hosts that still lack a category, with their traffic: what to label next."""
    t = Tables(spark, folder)
    return L.hosts_to_label(L.label_domains(t.site_domains, t.taxonomy_terms, t.model_answers), t.site_domains, t.host_visits)


def live_account_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Directory of the accounts on all stored live pages; also written as CSV."""
    found = W.account_audience(_stored_cards(spark, folder), Tables(spark, folder).live_pages)
    found = cut_lineage(spark, found, "account-audience")
    write_csv(found, work_path(spark, "account-audience-export"))
    return found


def sample_answers(spark: SparkSession, folder: str, n: int = 10, seed: int = 42) -> DataFrame:
    """Exactly ``n`` labelled domains picked by a seeded hash order, for a spot check."""
    return splits.sample_rows(label_site_domains(spark, folder), "content", n, seed)


def extract_room_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Live-room ids in URL-encoded JSON of every stored page, in page order."""
    return W.extract_ids(Tables(spark, folder).live_pages)


def _stored_cards(spark: SparkSession, folder: str) -> DataFrame:
    path = work_path(spark, "live-cards")
    W.extract_cards(Tables(spark, folder).live_pages).write.parquet(path)
    return spark.read.parquet(path)


def extract_live_cards(spark: SparkSession, folder: str, base: str = W.DEFAULT_BASE) -> DataFrame:
    """Complete account cards of the stored live pages; writes them as CSV and the skipped counts per page."""
    cards = _stored_cards(spark, folder)
    live = W.live_cards(cards, base)
    out = work_path(spark, "live-cards-export")
    write_csv(live, f"{out}/cards")
    W.skipped_cards(cards).write.parquet(f"{out}/skipped")
    return live


def profile_link_fields(spark: SparkSession, folder: str, base: str = W.DEFAULT_BASE) -> DataFrame:
    """Account id and absolute profile URL of every card link."""
    cards = _stored_cards(spark, folder).filter(F.col("href").isNotNull())
    acc, url = W.link_fields(F.col("href"), base)
    return cards.select("page_id", "card_no", "href", acc, url)


# --------------------------------------------------------------------------- SQL statements

CONTENT_KEYS_SQL = """
SELECT domain, site_name, domain || '|' || site_name AS content, count(*) AS copies
FROM site_domains GROUP BY domain, site_name
"""

_KEPT_TERMS = "SELECT line_no, term FROM taxonomy_terms WHERE regexp_replace(term, '^\\s+|\\s+$', '', 'g') <> ''"

TAXONOMY_STRING_SQL = f"""
SELECT string_agg(term, '|' ORDER BY line_no) AS terms, CAST(count(*) AS INTEGER) AS n_terms FROM ({_KEPT_TERMS})
"""

TAXONOMY_FILE_ROUND_TRIP_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY line_no) AS INTEGER) AS pos, term FROM ({_KEPT_TERMS})
"""

BUILD_PROMPTS_SQL = f"""
WITH t AS (SELECT string_agg(term, '|' ORDER BY line_no) AS terms FROM ({_KEPT_TERMS})),
c AS (SELECT DISTINCT domain || '|' || site_name AS content FROM site_domains
      WHERE domain IS NOT NULL AND site_name IS NOT NULL)
SELECT content, '{L.PROMPT_PREFIX}' || terms || '{L.PROMPT_MIDDLE}' || content AS prompt FROM c, t
"""

LATEST_ANSWER_PER_CONTENT_SQL = """
SELECT content, result, error, answered_at, attempt, answers FROM (
  SELECT *, count(*) OVER (PARTITION BY content) AS answers,
    row_number() OVER (PARTITION BY content ORDER BY answered_at DESC, attempt DESC, result ASC NULLS LAST) AS rn
  FROM model_answers) WHERE rn = 1
"""

_PATTERN = f"SELECT string_agg(regexp_escape(term), '|' ORDER BY line_no) AS pattern FROM ({_KEPT_TERMS})"

EXTRACT_CATEGORIES_SQL = f"""
WITH p AS ({_PATTERN}),
m AS (SELECT content, answered_at, attempt,
        CASE WHEN result IS NULL THEN []::VARCHAR[] ELSE regexp_extract_all(result, pattern) END AS ms
      FROM model_answers, p)
SELECT content, answered_at, attempt, CAST(len(ms) AS INTEGER) AS matches,
  coalesce(array_to_string(list_sort(list_distinct(ms)), '|'), '') AS category FROM m
"""

_LABELS = f"""
p AS ({_PATTERN}),
c AS (SELECT DISTINCT domain || '|' || site_name AS content FROM site_domains
      WHERE domain IS NOT NULL AND site_name IS NOT NULL),
ok AS (SELECT content, result FROM (
  SELECT content, result, row_number() OVER (PARTITION BY content ORDER BY answered_at DESC, attempt DESC, result) AS rn
  FROM model_answers WHERE result IS NOT NULL) WHERE rn = 1),
last AS (SELECT content, error FROM (
  SELECT content, error, row_number() OVER (PARTITION BY content
    ORDER BY answered_at DESC, attempt DESC, result ASC NULLS LAST) AS rn FROM model_answers) WHERE rn = 1),
labels AS (SELECT c.content, ok.result, CASE WHEN ok.result IS NULL THEN last.error END AS error,
  CASE WHEN ok.result IS NULL THEN ''
       ELSE coalesce(array_to_string(list_sort(list_distinct(regexp_extract_all(ok.result, p.pattern))), '|'), '')
  END AS category
  FROM c LEFT JOIN ok USING (content) LEFT JOIN last USING (content), p)"""

LABEL_SITE_DOMAINS_SQL = f"WITH {_LABELS} SELECT content, result, error, category FROM labels"

_HOST = "regexp_replace(regexp_replace(lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')), '^www\\.', ''), '\\.+$', '')"

CATEGORY_HOST_VISITS_SQL = f"""
WITH {_LABELS},
k AS (SELECT DISTINCT {_HOST.format(c='domain')} AS host, domain || '|' || site_name AS content FROM site_domains
      WHERE domain IS NOT NULL AND site_name IS NOT NULL),
ht AS (SELECT DISTINCT host, unnest(string_split(category, '|')) AS category FROM k JOIN labels USING (content)),
v AS (SELECT DISTINCT visit_id, uid, {_HOST.format(c='host')} AS host FROM host_visits)
SELECT ht.category, count(*) AS visits, count(DISTINCT uid) AS users
FROM v JOIN ht USING (host) WHERE ht.category <> '' GROUP BY ht.category
"""

HOSTS_TO_LABEL_SQL = f"""
WITH {_LABELS},
k AS (SELECT DISTINCT {_HOST.format(c='domain')} AS host, domain || '|' || site_name AS content FROM site_domains),
s AS (SELECT host, bool_or(coalesce(category, '') <> '') AS labelled, bool_or(result IS NOT NULL) AS answered
      FROM k LEFT JOIN labels USING (content) GROUP BY host),
v AS (SELECT DISTINCT visit_id, uid, {_HOST.format(c='host')} AS host FROM host_visits)
SELECT v.host, count(*) AS visits, count(DISTINCT uid) AS users,
  CASE WHEN answered IS NULL THEN 'unlisted' WHEN answered THEN 'uncategorised' ELSE 'unanswered' END AS status
FROM v LEFT JOIN s ON s.host = v.host WHERE v.host <> '' AND NOT coalesce(labelled, false) GROUP BY v.host, answered
"""

LABEL_HISTORY_SEQUENCES_SQL = f"""
WITH {_LABELS},
k AS (SELECT DISTINCT {_HOST.format(c='domain')} AS host, domain || '|' || site_name AS content FROM site_domains),
ht AS (SELECT DISTINCT host, unnest(string_split(category, '|')) AS category FROM k JOIN labels USING (content)),
v AS (SELECT uid, {_HOST.format(c='host')} AS host, strftime(ts AT TIME ZONE 'UTC', '%Y%m%d') AS d,
        date_diff('day', CAST(ts AT TIME ZONE 'UTC' AS DATE), DATE '2025-07-01') - 1 AS k FROM host_visits WHERE uid IS NOT NULL),
e AS (SELECT DISTINCT uid, CASE WHEN k < 10 THEN '0009' ELSE '1019' END AS bucket, d, regexp_replace(category, '\\s', '_', 'g') AS t
      FROM v JOIN ht USING (host) WHERE k BETWEEN 0 AND 19 AND category <> '')
SELECT uid, bucket, string_agg(t, ' ' ORDER BY d, t) AS labels, string_agg(d, ' ' ORDER BY d, t) AS dates FROM e GROUP BY uid, bucket
"""

SAMPLE_ANSWERS_SQL = f"""
WITH {_LABELS}
SELECT content, result, error, category FROM labels
ORDER BY ('0x' || substr(md5(content || '|42'), 1, 8))::BIGINT, content LIMIT 10
"""

EXTRACT_ROOM_IDS_SQL = """
SELECT page_id, CAST(pos AS INTEGER) AS pos, room_id FROM (
  SELECT page_id, unnest(ids) AS room_id, generate_subscripts(ids, 1) AS pos FROM (
    SELECT page_id, regexp_extract_all(html, 'room_id%22%3A%22([0-9]+)%22', 1) AS ids FROM live_pages))
"""
