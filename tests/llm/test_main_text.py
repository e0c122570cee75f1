"""Main text extraction on pages made up for the tests, with sites left out of the fit."""

import random
from itertools import product

import numpy as np

from propflow.llm.main_text import blocks_of, extract_main_text, viterbi


def page(pick, site):
    words = lambda lo, hi: " ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 8))) for _ in range(pick.randint(lo, hi)))
    main = [words(3, 8)] + [words(8, 90) + "." for _ in range(pick.randint(1, 9))]
    links = "".join(f"<li><a href='/x'>{words(1, 2)}</a>" for _ in range(pick.randint(2, 8)))
    menu, box, comments = [("<nav>", "<article>", "<section id=comments>"), ("<div class='site-menu'>", "<div class='post-content'>", "<div class=\"comments\">"), ("<div>", "<main>", "<div class=userComments>")][site]
    end = lambda tag: f"</{tag[1:].split()[0].strip('>')}>"
    body = f"<h1>{main[0]}</h1>" + "".join(f"<p>{t}" for t in main[1:])
    notes = "".join(f"<p>{words(5, 60)}.</p>" for _ in range(pick.randint(0, 4)))
    html = f"<html><body>{menu}<ul>{links}</ul>{end(menu)}{box}{body}{end(box)}{comments}<h3>{words(1, 2)}</h3>{notes}{end(comments)}<footer>&copy; {words(1, 9)}</footer>"
    return html, "\n".join(main)


def test_blocks():
    html = """<!doctype html><title>no <b></title><body class="a-b cD" data-id=zz>x &amp; <b>y</b>z<br>w<!-- <p>no --><script>if (a<b) "</p>"</script>
    <p id='q>r'>one<p>two&nbsp;&eacute; <ul><li>three<li><a href="/">four</a></ul> </div>tail < 5 <img alt=">">"""
    got = blocks_of(html)
    assert [t for _, _, t in got] == ["x & yz w", "one", "two é", "three", "four", "tail < 5"]
    assert [p for p, _, _ in got][:2] == ["/body a b c d", "/body a b c d/p q r"] and got[4][1][1] > 0 == got[3][1][1]
    assert blocks_of("") == blocks_of("<p> <!-- x") == [] and [t for _, _, t in blocks_of("<div>" * 5000 + "deep")] == ["deep"]


def test_viterbi_finds_the_best_labels():
    rng = np.random.default_rng(1)
    counts, moves = np.array([3, 0, 1, 6, 3]), rng.normal(size=(2, 2))
    scores = rng.normal(size=(counts.sum(), 2))
    got, at = viterbi(scores, counts, moves), 0
    for n in counts:
        value = lambda y: sum(scores[at + i, k] for i, k in enumerate(y)) + sum(moves[a, b] for a, b in zip(y, y[1:]))
        assert tuple(got[at : at + n]) == max(product((0, 1), repeat=n), key=value)
        at += n


def test_main_text_is_learned(spark):
    pick = random.Random(3)
    labelled = [page(pick, i % 2) for i in range(300)] + [("<nav><a>only a menu</a></nav>", "")] * 9 + [(None, "x"), ("<p>x", None)]
    held = [page(pick, i % 3) for i in range(150)]
    rows = [(i, "u", h, "x", "x") for i, (h, _) in enumerate(held)] + [(900, None, None, None, None), (901, "u", "", "x", "x"), (901, "u", "", "x", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, score string")
    fit = spark.createDataFrame(labelled, "html string, text string")
    got = extract_main_text(spark, pages, fit).collect()
    texts = {r.page_id: r.text for r in got}
    assert len(got) == len(rows) and texts[900] == texts[901] == ""
    assert np.mean([texts[i] == t for i, (_, t) in enumerate(held) if i % 3 < 2]) > 0.97
    shared = [len(set(texts[i].split("\n")) & set(t.split("\n"))) / len(set(texts[i].split("\n")) | set(t.split("\n"))) for i, (_, t) in enumerate(held) if i % 3 == 2]
    assert np.mean(shared) > 0.9  # a layout that the fit has not seen
    assert {r.text for r in extract_main_text(spark, pages, fit.limit(0)).collect()} == {""}
    assert extract_main_text(spark, pages.limit(0), fit).count() == 0
