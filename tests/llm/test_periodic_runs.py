"""Periodic runs against a search of all periods and places, on texts made up for the tests."""

import random

import numpy as np
import pytest

from propflow.llm.periodic_runs import Grammar, collapse_periodic_runs, find_runs

SCHEMA = "doc_id long, text string, runs string, lang string"


def brute_runs(words, least=24, times=3):
    seen, out = set(), []
    for p in range(1, len(words) // times + 1):
        start = 0
        for i in range(p, len(words) + 1):
            if i == len(words) or words[i] != words[i - p]:
                if i - start >= max(least, times * p) and (start, i) not in seen:
                    seen.add((start, i))
                    out.append((start, i - start, p))
                start = i - p + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def made_up_texts():
    pick = random.Random(8)
    texts = [[], ["a"] * 23, ["a"] * 24, ["a"] * 500, list("ab") * 12, list("ab") * 12 + ["a"], (list("aab") * 9 + ["c"]) * 4]
    for n in range(120):
        words = [pick.choice("ab" if n % 3 else "abcdefghij") for _ in range(pick.randint(1, 200))]
        for _ in range(n % 4):
            part = [pick.choice("abc") for _ in range(pick.choice([1, 2, 5, 9, 30]))]
            at = pick.randrange(len(words))
            words[at:at] = (part * 40)[: pick.randint(1, 5 * len(part) + 20)]
        texts.append(words)
    return texts


def test_common_extensions():
    pick = random.Random(1)
    s = [-1, *(pick.choice([1, 1, 1, 2, 3]) for _ in range(300)), -2]
    grammar = Grammar(np.array(s))
    i, j = np.array([(i, j) for i in range(1, 301, 3) for j in range(i + 1, 301)]).T
    for back, step in ((False, 1), (True, -1)):
        want = []
        for a, b in zip(i.tolist(), j.tolist()):
            n = 0
            while s[a + step * n] == s[b + step * n]:
                n += 1
            want.append(n)
        assert grammar.common(i, j, back).tolist() == want


@pytest.mark.parametrize("least, times", [(24, 3), (4, 2), (1, 5)])
def test_runs_equal_a_full_search(least, times):
    texts = made_up_texts()
    names = {w: k for k, w in enumerate("abcdefghij")}
    text, *runs = find_runs(np.array([names[w] for t in texts for w in t]), np.array([len(t) for t in texts]), least, times)
    got = [[] for _ in texts]
    for i, *r in zip(text.tolist(), *(x.tolist() for x in runs)):
        got[i].append(tuple(r))
    assert got == [brute_runs(t, least, times) for t in texts]


def test_texts_are_collapsed(spark):
    texts = made_up_texts() + [("one two three four five " * 3000).split()]
    rows = [(i, " \n\t".join(t), "x", "x") for i, t in enumerate(texts)] + [(900, None, None, None), (900, None, None, None), (None, " \t", "x", "x")]
    got = sorted(collapse_periodic_runs(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect(), key=lambda r: r.doc_id if r.doc_id is not None else 999)
    assert len(got) == len(rows)
    for (i, text, *_), r in zip(rows, got):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = brute_runs(words) if len(words) < 10_000 else [(0, len(words), 5)] if i < len(texts) else []
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        assert r.doc_id == i and [tuple(x) for x in r.runs] == runs
        assert r.text == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert collapse_periodic_runs(spark.createDataFrame([], SCHEMA)).count() == 0
