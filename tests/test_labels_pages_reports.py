import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from propflow.plans import labelling as L


def test_card_extraction_edge_cases(spark):
    from propflow.operators.web import parse_cards

    # Made-up page fragments for the test.
    html = ('<html><head><meta charset="utf-8"><script>var s="</p><div class=\\"live-card-wrapper\\">";</script></head>'
            '<body><div class="x live-card-wrapper"><a href="/user/42/"><span class="nickname"> Ann <b>B</b> </span></a>'
            '<span class="online-count">1.2万</span></div>'
            '<div class="live-card-wrapper"><a class="link"><span class="nickname">No link</span></a>'
            '<span class="online-count">5</span></div>'
            '<div class="live-card-wrapper"><a href="/user/7/"><span class="nickname">Cut')
    cards = parse_cards(html)
    assert len(cards) == 3
    assert (cards[0]["name"], cards[0]["href"], cards[0]["viewers"]) == ("Ann B", "/user/42/", "1.2万")
    assert cards[1]["href"] is None
    assert cards[2]["viewers"] is None


def test_live_cards_and_links(spark):
    path = data_dir("sf0.01")
    cards = L.extract_live_cards(spark, path)
    assert cards.filter(F.col("account_name").isNull() | F.col("viewers").isNull()).count() == 0
    links = L.profile_link_fields(spark, path)
    assert links.count() >= cards.count()
    row = links.filter(F.col("href") == "/user/42/").collect()
    for r in links.limit(20).collect():
        parts = r.href.split("/")
        assert r.account_id == (parts[-2] if len(parts) >= 2 else None)
        assert r.profile_url == "https://live.example-video.test" + r.href
    assert row == [] or row[0].account_id == "42"


def test_link_field_rules(spark):
    from propflow.operators.web import link_fields

    df = spark.createDataFrame([("/user/42/",), ("/user/42",), ("x",)], "href string")
    acc, url = link_fields(F.col("href"))
    got = [r.account_id for r in df.select(acc).collect()]
    assert got == ["42", "user", None]
