"""Periodic runs, vector clusters and main text of pages, against brute-force versions over small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlens.llm import clustering, main_text, periodic_runs
from tests.conftest import data_root


def _next_smaller(word):
    n = len(word)
    return [next((j for j in range(i + 1, n) if word[j:] < word[i:]), n) - i for i in range(n)]


def _runs(word, repeats, least):
    """Every stretch with smallest period p and enough words, found by trying all periods."""
    found = set()
    for p in range(1, len(word) // repeats + 1):
        i = 0
        while i + p < len(word):
            start = i
            while i + p < len(word) and word[i] == word[i + p]:
                i += 1
            size = i + p - start
            if size >= max(least, repeats * p) and not any(
                    all(word[start + k] == word[start + k + q] for k in range(size - q)) for q in range(1, p)):
                found.add((start, p, size))
            i += 1
    return sorted(found)


def _periodic_words(rng):
    """Words from a small vocabulary, half of them with a periodic middle (made up for the test)."""
    words = [rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randrange(60))]
    if words and rng.random() < 0.5:
        a, p = rng.randrange(len(words)), rng.randrange(1, 7)
        end = rng.randrange(a, len(words) + 1)
        words[a:end] = [words[min(a + (i - a) % p, len(words) - 1)] for i in range(a, end)]
    return words


def test_lyndon_words_and_runs():
    rng = random.Random(3)
    for _ in range(3000):
        word = _periodic_words(rng)
        assert periodic_runs.lyndon_lengths(word) == _next_smaller(word)
        for repeats, least in ((4, 6), (2, 2), (3, 4)):
            assert periodic_runs.find_runs(np.array(word, "i8"), repeats, least) == _runs(word, repeats, least)


def test_run_report(spark):
    rng = random.Random(4)
    texts = [" \n".join(f"w{w}" for w in _periodic_words(rng)) for _ in range(400)]
    texts += [None, "", " \t", "one", "a " * 5, "a " * 6, "a b " * 4 + "a", "ü é " * 9, "x y z " * 40_000, " ".join(map(str, range(50_000)))]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, top int").repartition(3)
    report = {r.doc_id: r for r in periodic_runs.run_report(docs).collect()}
    assert len(report) == len(texts)
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = [(0, 3, len(words))] if i == len(texts) - 2 else [] if i == len(texts) - 1 else _runs(words, 4, 6)
        dropped = {k for start, p, size in runs for k in range(start + p, start + size)}
        row = report[i]
        assert row.n_runs == len(runs)
        assert row.runs_sha256 == sha("".join(f"{s},{size},{p}\n" for s, p, size in runs))
        assert row.collapsed_sha256 == sha(" ".join(w for k, w in enumerate(words) if k not in dropped))
        if runs:
            top = max(runs, key=lambda r: (r[2] / r[1], -r[0], -r[1]))
            assert (row.start, row.period, row.length, row.exponent_milli) == (*top, 1000 * top[2] // top[1])
        else:
            assert (row.start, row.period, row.length, row.exponent_milli) == (None,) * 4
    assert periodic_runs.run_report(docs.limit(0)).collect() == []


def _clustered(rows, clusters, rounds, seed):
    """Plain k-means over Python integers."""
    kept = {i: [math.floor(1024 * float(x)) for x in v] for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    centroids = [kept[i] for i in order[:clusters]]
    apart = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c, strict=True))
    assign = lambda: {i: min((apart(v, c), k) for k, c in enumerate(centroids)) for i, v in kept.items()}
    for _ in range(rounds):
        nearest = assign()
        for k in range(len(centroids)):
            own = [kept[i] for i in kept if nearest[i][1] == k]
            if own:
                centroids[k] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    return {i: (k, d) for i, (d, k) in assign().items()}, centroids


@pytest.mark.parametrize("rounds", [0, 1, 10])
def test_clusters(spark, rounds):
    rng = np.random.default_rng(6)
    middles = rng.normal(size=(5, 64))
    rows = [(i, [float(np.float32(x)) for x in middles[i % 5] + rng.normal(size=64) * 0.6]) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(40)]
    rows += [(400, None), (401, []), (402, [0.5] * 63), (403, [None] + [0.1] * 63), (404, [math.nan] + [0.1] * 63),
             (405, [math.inf] + [0.1] * 63), (406, [0.0] * 64), (407, [-3000.25] + [0.0] * 63)]
    table = spark.createDataFrame([(*r, 9, "x") for r in rows], "vec_id long, embedding array<float>, cluster int, vector string").repartition(4)
    placed, centroids = clustering.cluster_vectors(table, rounds=rounds)
    expected, middles = _clustered(rows, 8, rounds, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in placed.collect()} == expected
    assert centroids.tolist() == middles


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0] * 64), (2, [1.0] * 64), (3, [2.0] * 64)], "vec_id long, embedding array<float>")
    placed, centroids = clustering.cluster_vectors(table)
    assert sorted(r.distance for r in placed.collect()) == [0, 0, 0] and len(centroids) == 3
    placed, centroids = clustering.cluster_vectors(table.limit(0))
    assert placed.collect() == [] and len(centroids) == 0


def test_cluster_report_adds_up(spark):
    rows = clustering.centroid_clustering_job(spark, str(data_root() / "odd")).collect()
    assert rows and all(r.inertia == sum(x.distance for x in rows) for r in rows)
    for k in {r.cluster for r in rows}:
        own = [r for r in rows if r.cluster == k]
        assert {r.cluster_inertia for r in own} == {sum(r.distance for r in own)} and len({r.centroid_sha256 for r in own}) == 1


SENTENCE = "Rain fell on the hills, and the river rose. By noon, the lower road was closed; nobody was hurt."
# Made-up pages and the text that belongs to each.
PAGES = {
    "divisions": (f'<body class="has-sidebar"><div id="header"><h1>Site</h1></div><ul class="menu"><li><a href=x>Home</a><li><a href=y>News</a></ul>'
                  f'<div id="content"><h2>Title</h2><p>{SENTENCE}<p>{SENTENCE}<p>The end.</div><div class="sidebar"><p>{SENTENCE}</p></div>'
                  f'<div id="comments"><p>{SENTENCE}</p><p>{SENTENCE}</p></div><div class="footer">2020 Me.</div></body>',
                  ["Title", SENTENCE, SENTENCE, "The end."]),
    "bare": (f'<div><a href=1>Home</a> <a href=2>About us</a></div><h1>Title</h1><p>{SENTENCE}</p><ul><li>One, two<li>Three</ul>'
             f'<p>{SENTENCE}</p><div>Copyright 2020</div>', ["Title", SENTENCE, "One, two", "Three", SENTENCE]),
    "article": (f'<main><article class="post"><header class="entry-header"><h1><a href=x>Title</a></h1><p>By me</p></header>'
                f'<div class="entry-content"><p>{SENTENCE}</p><div class="ad-slot">Buy</div><blockquote>Q</blockquote><form><label>Mail</label>'
                f'</form></div><footer>Tags</footer></article><article class="comment"><p>{SENTENCE}</p></article></main>', ["Title", SENTENCE, "Q"]),
    "notice": (f'<div class="cookie-notice"><p>{SENTENCE}</p></div><script>var t = "<p>no</p>";</script><div><h1>Hello</h1><p>Hi.</p></div>',
               ["Hello", "Hi."]),
    "spaces": ("<article><p>a&nbsp;b \n &#x41; &lt;i&gt;<br>caf&eacute; &am</p>tail</article>", ["a b A <i> café &am", "tail"]),
    "text": ("only text &amp; more", ["only text & more"]),
    "cut": (f"<article><p>{SENTENCE}<p>And th", [SENTENCE, "And th"]),
}


def test_main_text(spark):
    rows = [(i, f"http://{name}", html, "x", 1) for i, (name, (html, _)) in enumerate(PAGES.items())]
    rows += [(90, "u", None, "x", 1), (91, None, "", "x", 1), (92, "u", "<script>x", "x", 1), (93, "u", f"<p>{SENTENCE * 20_000}</p>", "x", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars int")
    found = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    for i, (name, (_, lines)) in enumerate(PAGES.items()):
        assert found[i] == "\n".join(lines), name
    assert (found[90], found[91], found[92], len(found[93])) == ("", "", "", len(SENTENCE) * 20_000)
    assert main_text.extract_main_text(pages.limit(0)).collect() == []


def test_landed_pages_give_their_articles(spark):
    job = main_text.main_text_job(spark, str(data_root() / "odd"))
    assert job.where(F.col("n_chars") != F.char_length("text")).isEmpty() and job.where("n_chars > 0").count() > 200
