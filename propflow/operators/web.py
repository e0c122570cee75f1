"""Record extraction from stored web pages.

Id extraction is a regular-expression job.  Card extraction needs an HTML
tokenizer (real pages are not XML: unclosed tags, ``</p>`` inside scripts, cut-off
documents), so it runs the standard-library ``html.parser`` on executors in
Arrow batches; only the small per-card fields come back to the JVM.
"""

from __future__ import annotations

from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import escape_regex

DEFAULT_BASE = "https://live.example-video.test"

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source",
             "track", "wbr"}

CARD_SCHEMA = ("page_id bigint, card_no int, account_name string, href string, viewers string, "
               "complete boolean")


def extract_ids(pages: DataFrame, marker: str = "room_id%22%3A%22", key: str = "page_id", col: str = "html") -> DataFrame:
    """Every ``<marker><digits>%22`` occurrence, left to right, as ``(key, pos, room_id)`` with pos from 1."""
    pattern = escape_regex(marker) + r"([0-9]+)%22"
    ids = F.regexp_extract_all(F.col(col), F.lit(pattern), 1)
    return pages.select(key, F.posexplode(ids).alias("pos", "room_id")).select(
        key, (F.col("pos") + 1).cast("int").alias("pos"), "room_id")


class _CardParser(HTMLParser):
    """Collects card elements by class name; script and style text never forms a card."""

    def __init__(self, card_class: str, name_class: str, count_class: str):
        super().__init__(convert_charrefs=True)
        self.card_class, self.name_class, self.count_class = card_class, name_class, count_class
        self.stack: list[str] = []
        self.cards: list[dict] = []
        self.open: list[tuple[dict, int, dict]] = []  # cards around this place: card, depth, fields being read

    def parse_marked_section(self, i, report=1):
        """Pass over a marked section, well-formed or not."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    @staticmethod
    def _classes(attrs) -> list[str]:
        return next((v.split() for k, v in attrs if k == "class" and v), [])

    def handle_starttag(self, tag, attrs):
        classes = self._classes(attrs)
        if tag in VOID_TAGS:
            return
        self.stack.append(tag)
        if self.card_class in classes:
            self.cards.append({"name": None, "href": None, "viewers": None, "closed": False})
            self.open.append((self.cards[-1], len(self.stack), {}))
        for card, _, reading in self.open:
            if tag == "a" and card["href"] is None:
                card["href"] = dict(attrs).get("href")
            for field, name in (("name", self.name_class), ("viewers", self.count_class)):
                if name in classes and card[field] is None and field not in reading:
                    reading[field] = (len(self.stack), [])

    def handle_startendtag(self, tag, attrs):
        for card, _, _ in self.open:
            if tag == "a" and card["href"] is None:
                card["href"] = dict(attrs).get("href")

    def handle_endtag(self, tag):
        while tag in self.stack:
            depth, top = len(self.stack), self.stack.pop()
            for card, start, reading in self.open:
                for field in [f for f, (d, _) in reading.items() if d == depth]:
                    card[field] = "".join(reading.pop(field)[1]).strip()
                card["closed"] |= start == depth
            self.open = [c for c in self.open if c[1] != depth]
            if top == tag:
                break

    def handle_data(self, data):
        if self.stack and self.stack[-1] in ("script", "style"):
            return
        for _, _, reading in self.open:
            for _, text in reading.values():
                text.append(data)


def parse_cards(html: str, card_class="live-card-wrapper", name_class="nickname", count_class="online-count"):
    """Cards of one page as dicts with name, href, viewers and whether the card element was closed."""
    p = _CardParser(card_class, name_class, count_class)
    p.feed(html or "")
    p.close()
    return p.cards


def extract_cards(pages: DataFrame, key: str = "page_id", col: str = "html", card_class="live-card-wrapper",
                  name_class="nickname", count_class="online-count") -> DataFrame:
    """Every card element of every page, numbered in document order, with possibly missing fields."""

    def run(batches):
        import pandas as pd

        for pdf in batches:
            out = {"page_id": [], "card_no": [], "account_name": [], "href": [], "viewers": [], "complete": []}
            for pid, html in zip(pdf[key].tolist(), pdf[col].tolist()):
                for i, c in enumerate(parse_cards(html, card_class, name_class, count_class), start=1):
                    out["page_id"].append(pid)
                    out["card_no"].append(i)
                    out["account_name"].append(c["name"])
                    out["href"].append(c["href"])
                    out["viewers"].append(c["viewers"])
                    out["complete"].append(bool(c["closed"]))
            yield pd.DataFrame(out)

    return pages.select(F.col(key).cast("long").alias(key), col).mapInPandas(run, CARD_SCHEMA.replace("page_id", key))


def link_fields(href, base: str = DEFAULT_BASE):
    """``(account_id, profile_url)``: the second-last '/' segment of the link, and base + link."""
    return (F.try_element_at(F.split(href, "/", -1), F.lit(-2)).alias("account_id"),
            F.concat(F.lit(base), href).alias("profile_url"))


def live_cards(cards: DataFrame, base: str = DEFAULT_BASE) -> DataFrame:
    """Cards holding a name, a link and a viewer count, with account id and profile URL."""
    full = cards.filter(F.col("account_name").isNotNull() & F.col("href").isNotNull() & F.col("viewers").isNotNull())
    acc, url = link_fields(F.col("href"), base)
    return full.select("page_id", "card_no", "account_name", acc, url, "viewers")


def skipped_cards(cards: DataFrame) -> DataFrame:
    """Per page, the number of cards skipped for a missing field."""
    missing = F.col("account_name").isNull() | F.col("href").isNull() | F.col("viewers").isNull()
    return cards.groupBy("page_id").agg(F.count_if(missing).alias("skipped"), F.count(F.lit(1)).alias("cards"))


def viewer_count(text) -> F.Column:
    """``1234`` and ``1.2万`` (times 10,000) as whole numbers, rounded half up; null for other text."""
    number = F.regexp_extract(text, r"^([0-9]+(?:\.[0-9]+)?)万$", 1)
    plain = F.when(text.rlike(r"^[0-9]+$"), text)
    return F.coalesce(plain.try_cast("bigint"), F.round(F.when(number != "", number).try_cast("decimal(30,12)") * 10_000, 0).try_cast("bigint"))


def account_audience(cards: DataFrame, pages: DataFrame, base: str = DEFAULT_BASE) -> DataFrame:
    """One row per account on complete cards: latest name and link, most viewers, pages and times seen."""
    live = live_cards(cards.filter("complete"), base).filter(F.col("account_id").isNotNull())
    seen = live.join(pages.select("page_id", "fetched_at"), "page_id")
    latest = F.max_by(F.struct("account_name", "profile_url"), F.struct("fetched_at", "page_id", "card_no"))
    found = seen.groupBy("account_id").agg(latest.alias("latest"), F.max(viewer_count(F.col("viewers"))).alias("peak_viewers"), F.count_distinct("page_id").alias("pages"),
                                           F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"))
    return found.select("account_id", "latest.account_name", "latest.profile_url", "peak_viewers", "pages", "first_seen", "last_seen")
