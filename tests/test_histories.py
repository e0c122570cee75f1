"""Histories, campaign and labelling reports, and the model's test at a later date."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from conftest import assert_same, data_dir, duck
from propflow.operators.web import parse_cards
from propflow.plans import behaviour as P
from propflow.plans import labelling

CASES = [
    (P.product_history_sequences, P.PRODUCT_HISTORY_SEQUENCES_SQL),
    (P.label_history_sequences, labelling.LABEL_HISTORY_SEQUENCES_SQL),
    (P.campaign_performance, P.CAMPAIGN_PERFORMANCE_SQL),
    (labelling.hosts_to_label, labelling.HOSTS_TO_LABEL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    assert_same(job(spark, data_dir(folder)), duck(data_dir(folder)), sql)


def test_account_directory(spark):
    path, cards = data_dir("sf0.01"), {}
    for page in spark.read.parquet(f"{path}/live_pages.parquet").collect():
        for no, c in enumerate(parse_cards(page.html), 1):
            if c["closed"] and c["name"] is not None and c["href"] is not None and c["viewers"] is not None:
                m = re.fullmatch(r"([0-9]+)|([0-9]+(?:\.[0-9]+)?)万", c["viewers"])
                n = m and int(m[1] or (Decimal(m[2]) * 10_000).quantize(Decimal(1), ROUND_HALF_UP))
                cards.setdefault(c["href"].split("/")[-2], []).append((page.fetched_at, page.page_id, no, c["name"], n))
    got = {r.account_id: r for r in labelling.live_account_audience(spark, path).collect()}
    assert got.keys() == cards.keys() and len(got) > 10
    for account, seen in cards.items():
        r = got[account]
        assert (r.account_name, r.pages, r.first_seen, r.last_seen) == (max(seen)[3], len({s[1] for s in seen}), min(seen)[0], max(seen)[0])
        assert r.peak_viewers == max((s[4] for s in seen if s[4] is not None), default=None)
