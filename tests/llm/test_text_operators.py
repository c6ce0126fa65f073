"""Operators that work on one text, page or conversation at a time."""

import hashlib
import os
import re
from collections import Counter, defaultdict
from html import unescape

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from adpulse.llm import chat, fingerprints, licenses, sharding, toxicity
from adpulse.llm.html_text import main_text, page_texts
from adpulse.llm.jobs import toxicity_report
from adpulse.llm.neighbours import nearest_neighbours


# -- chat ---------------------------------------------------------------------

@pytest.mark.parametrize("template", [
    chat.Template(), chat.Template("<|im_start|>", "\n", "<|im_end|>\n"), chat.Template("[[:", "]]", "##/##"), chat.Template("xxy", ">", "aab")])
def test_chat_round_trip(spark, template):
    # Made-up turns that hold the templates' own marks.
    texts = [r"\### Assistant: </turn> ok", "", None, "####\\", "a </turn>\n### user: b", "<", "\\\\</", "é\n", "<|im_end|>\n<|im_start|>user\nx",
             "<|im_end|", "##/##", "##/", "[[user]]", "aaab", "aa", "xxya"]
    rows = [(c, i, role, texts[(i + c) % len(texts)], "x") for c in range(16)
            for i, role in enumerate(["user", "assistant", "user", "assistant"])]
    rows += [(99, None, None, None, "x"), (99, 1, "tool: x", "t", "x"), (99, 1, "tool: x", "t", "x"), (None, 0, "user", "u", "x")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segments string")
    got = {r["conv_id"]: r for r in chat.chat_digests(df, template).collect()}
    chats = defaultdict(list)
    for c, i, role, text, _ in rows:
        chats[c].append((-1 if i is None else i, role or "", text or ""))
    assert got.keys() == chats.keys()
    for c, turns in chats.items():
        turns.sort()
        learned = "".join(t for _, role, t in turns if role == "assistant")
        assert got[c]["n_turns"] == len(turns)
        assert got[c]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in turns).encode()).hexdigest()
        assert (got[c]["loss_chars"], got[c]["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert got[c]["in_order"] == (c in range(16) or c is None)


@pytest.mark.parametrize("marks", [("#", ":", "</>"), ("<s>", "x", "</>"), ("<s>", "", "</>"), ("<s>", ":", "aaa"), ("<s>", ":", "\\n")])
def test_marks_that_cant_be_told_from_text(marks):
    with pytest.raises(ValueError):
        chat.Template(*marks)


def test_chat_order(spark):
    rows = [(1, 0, "assistant", "a"), (2, 0, "system", "s"), (2, 1, "user", "u"), (2, 2, "user", "u")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert [r["in_order"] for r in chat.chat_segments(df).orderBy("conv_id", "position").collect()] == [False, True, True, False]


# -- fingerprints ---------------------------------------------------------------

def test_fingerprints_estimate_overlap(spark):
    words = [f"w{i}" for i in range(3000)]
    pairs = [(" ".join(words[:2000]), " ".join(words[1000:])), ("a b", "A  b"), ("", None), ("a b", ""), ("a b c d e f", "b c d e f g")]
    df = spark.createDataFrame(pairs, "x string, y string")
    a, b = (fingerprints.sketch(F.col(c)) for c in "xy")
    df = df.select(a.alias("a"), b.alias("b"))
    a, b = F.col("a"), F.col("b")
    got = df.select(fingerprints.resemblance(a, b), fingerprints.containment(a, b), fingerprints.distinct_shingles(a),
                    fingerprints.as_text(a) == fingerprints.as_text(b)).collect()
    assert got[0][0] == pytest.approx(1 / 3, abs=0.2) and got[0][1] == pytest.approx(0.5, abs=0.25)
    assert got[0][2] == pytest.approx(1996, rel=0.4)
    assert [tuple(r) for r in got[1:]] == [(1, 1, 1, True), (1, 1, 0, True), (0, 0, 1, False), (pytest.approx(1 / 3), pytest.approx(0.5), 2, False)]


def test_fingerprints_merge(spark):
    text = " ".join(f"w{i % 700}x{i}" for i in range(1000))
    left, right = " ".join(text.split()[:600]), " ".join(text.split()[596:])
    whole, *parts = (fingerprints.sketch(F.lit(t)) for t in (text, left, right))
    assert spark.range(1).select(whole == fingerprints.merged(*parts)).first()[0]


# -- shards -----------------------------------------------------------------------

def test_shards(spark):
    rows = [(i, None if i % 9 == 0 else "é" * (i % 5), i) for i in range(8000)] + [(None, "x", 0), (5, "again", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard long")
    got = sharding.assign_shards(df).collect()
    assert len(got) == len(rows)
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 40)
    assert sorted(slots) == list(range(40))
    assert all(sorted(s) == list(range(len(s))) and 120 < len(s) < 290 for s in slots.values())
    assert 120 < sum(r["grown_shard"] == 40 for r in got) < 290
    assert sharding.assign_shards(df.limit(0)).count() == 0


def test_weights_move_documents_only_below_the_changed_node(spark):
    tree = sharding.even_tree(2, 2, 2)
    heavy = {**tree, 0: {**tree[0], 0: {0: 3.0, 1: 1.0}}}
    df = spark.range(4000)
    both = sharding.with_place(sharding.with_place(df, tree, "id", "old"), heavy, "id", "new").where("old != new").collect()
    assert both and all(r["new"] in (0, 1) or r["old"] in (0, 1) or r["new"] // 4 == 0 for r in both)
    assert all(r["new"] // 4 <= r["old"] // 4 for r in both)


# -- licenses ------------------------------------------------------------------------

def test_license_notices(spark, data_dir):
    rows = [(1, "é. released UNDER the mit license!", 0), (2, "the license was released", 0), (3, None, 0), (4, "", 0),
            (5, "x " * 9000 + licenses.NOTICES["BSD"].replace("source and ", "") + " Released under the MIT License." * 2, 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, start long")
    got = {(r["doc_id"], r["notice"], rows[r["doc_id"] - 1][1][r["start"]:r["end"]]) for r in licenses.license_notices(df).collect()}
    assert got == {(1, "MIT", "released UNDER the mit license"), (5, "MIT", "Released under the MIT License"),
                   (5, "BSD", licenses.NOTICES["BSD"].replace("source and ", ""))}
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    found = Counter((r["doc_id"], r["notice"]) for r in licenses.license_notices(docs).collect())
    patterns = {"MIT": "Released under the MIT License", "Apache-2.0": r"Licensed under the Apache License, Version 2\.0",
                "CC-BY-NC-4.0": r"Licensed under CC BY-NC 4\.0", "GPL-3.0": "licensed under the GNU General Public License"}
    want = Counter({(r["doc_id"], k): n for r in docs.collect() for k, p in patterns.items()
                    if (n := len(re.findall(p, r["text"] or "")))})
    assert found == want


def test_similar_notices_keep_their_names(spark):
    gpl = "This work is licensed under the GNU {}General Public License, version {}."
    texts = {"Released under the BSD License": "BSD license", "Licensed under the MIT License": "MIT", "Licensed under CC BY 4.0": "CC-BY-4.0",
             "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0", "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
             "Licensed under the Apache License, Version 1.1": None, gpl.format("", 2): "GPL-2.0", gpl.format("", 3): "GPL-3.0",
             "Released under the Foo License": None}
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted((r["doc_id"], r["notice"]) for r in licenses.license_notices(df).collect())
    assert got == [(i, name) for i, name in enumerate(texts.values()) if name]


def test_full_license_texts(spark):
    plain = {name: re.sub(r"[{}]", "", text) for name, text in licenses.TEXTS.items()}
    rows = [(i, f"Copyright me. {text} The end") for i, text in enumerate(plain.values())]
    rows.append((99, "Released under the ISC License. " + " x ".join([plain["MIT full text"]] * 2)))
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["notice"]) for r in found) == [
        (i, name) for i, name in enumerate(plain)] + [(99, "ISC")] + [(99, "MIT full text")] * 2
    assert all(r["coverage"] == 1 and r["start"] <= 15 and r["end"] >= len(rows[r["doc_id"]][1]) - 12 for r in found if r["doc_id"] < 99)


# -- pages -----------------------------------------------------------------------------

def test_pages(spark, data_dir):
    # A made-up page with everything around the article.
    page = ("<head><title>T</title></head><body><header>Top</header><nav><a href=/>Home</a></nav>"
            "<div id='cookie-notice'>We use cookies</div><article><header><h1>Head</h1></header><p>One &amp;\n two<br>three"
            "<p>a &lt; b</p><script>var x='</p>'</script><form>Name <input></form><div class='ad'>Buy</div>"
            "<section class=comments><article><p>First comment of a reader</p></article></section></article>"
            "<aside>Side</aside><footer>&copy; me</footer>")
    assert main_text(page) == "Head\nOne & two three\na < b"
    df = spark.createDataFrame([(1, "u", page, 0), (2, None, None, 0), (None, "u", "", 0)], "page_id long, url string, html string, text long")
    assert [(r["page_id"], r["n_chars"]) for r in page_texts(df).collect()] == [(1, 26), (2, 0), (None, 0)]
    for r in spark.read.parquet(os.path.join(data_dir, "sf0.01", "pages.parquet")).collect():
        inner = re.split(r"</?(?:p|h1)>", re.search("<article>(.*)</article>", r["html"], re.S)[1].replace("<br>", " "))
        parts = (" ".join(unescape(re.sub("<[^>]*>", "", x)).split()) for x in inner)
        assert main_text(r["html"]) == "\n".join(filter(None, parts))


STORY = "<p>It was the first day of the year, and the sea was as calm as it had been for weeks.</p>" * 3


# Made-up pages; each has the story as its only main text.
@pytest.mark.parametrize("page", [
    "<head><title>T</title><meta charset=utf-8><body>{}",
    "<head><title>T</title>{}",
    "<svg/>{}<svg><text>x</text></svg>", '<iframe src="/a" />{}', "<object data=a/>{}", '<div><aside class="x"/>{}</div>',
    "<form action=/search/>Name</form>{}<nav/>",
])
def test_unclosed_and_empty_elements(page):
    assert main_text(page.format(STORY)) == "\n".join(re.findall("<p>(.*?)</p>", STORY))


# Made-up pages whose wrappers have names or tags of side matter.
@pytest.mark.parametrize("page, text", [
    ("<article>{}<section id='related-work'><p>Others did this too.</p></section></article>", "{}\nOthers did this too."),
    ("<article>{}<p class='text-navy'>A blue line.</p></article>", "{}\nA blue line."),
    ("<article>{}<p>Read on. <span class='advert'>Buy <span>boats</span> now!</span><a class='share-button' href=x>Share</a></p></article>",
     "{}\nRead on."),
    ("<header><nav>Menu</nav><h1>The title</h1><p>Since 1900</p></header><div>{}</div>", "The title\n{}"),
    ("<div>{}<p><a href=x>This is a long line in the story that is as a whole a link to the source of it.</a></p></div>",
     "{}\nThis is a long line in the story that is as a whole a link to the source of it."),
    ("<div><ul><li><a href=x>Home</a><li><a href=x>News</a></ul>{}<p>Short end.</p></div>", "{}\nShort end."),
])
def test_class_names_and_tags_are_only_evidence(page, text):
    assert main_text(page.format(STORY)) == text.format("\n".join(re.findall("<p>(.*?)</p>", STORY)))


@pytest.mark.parametrize("page", [
    '<body class="has-sidebar">{}<div class=sidebar>Side</div>', '<article class="post category-social">{}</article>',
    '<div class="content-with-sidebar"><div>{}</div><div class="sidebar">Side</div></div>',
    "<body><form method=post><div class=menu>Menu</div><div>{}</div></form>", '<main id="social">{}<form>Name</form></main>',
    '<div class="post comments-open">{}<div id="comments"><p>A comment</div></div>',
    '<article>{}</article><div id="comments">' + "<p>I was there and it is not at all as the writer of this says it was.</p>" * 9 + "</div>",
    '<div id="cookie-consent">' + "<p>We and our partners use cookies for all that is in the list of the uses.</p>" * 9 + "</div><article>{}</article>",
])
def test_wrappers_named_like_side_matter(page):
    assert main_text(page.format(STORY)) == "\n".join(re.findall("<p>(.*?)</p>", STORY))


def test_articles_keep_their_links_and_dont_replace_the_story():
    # Made-up pages: sources at the end of an article, and a story beside teasers.
    links = "<p><a href=/a>A report of the ministry on the state of the coast and of the harbours</a></p><ul><li><a href=/b>Source</a></ul>"
    story = re.findall("<p>(.*?)</p>", STORY)
    assert main_text(f"<p>Top</p><article>{STORY}{links}</article>").split("\n") == [
        *story, "A report of the ministry on the state of the coast and of the harbours", "Source"]
    assert main_text("<div class=ad>Buy the best of all boats now</div><article><p>A short note</article>") == "A short note"
    teasers = '<article class="card"><a href=/c>More</a><p>Rain in the hills</p></article>' * 3
    assert main_text(f"<div>{STORY}</div>{teasers}").split("\n")[:3] == story


# -- neighbours -----------------------------------------------------------------------------

def test_neighbours_of_odd_vectors(spark):
    rows = [(i, [1.0, float(i % 3)], 0) for i in range(60)] + [
        (60, None, 0), (61, [0.0, 0.0], 0), (62, [None, 1.0], 0), (63, [float("nan"), 1.0], 0), (64, [float("inf"), 1.0], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score long")
    got = sorted((r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in nearest_neighbours(df, F.col("vec_id") % 20 == 0, 25).collect())
    want = []
    for q in (0, 20, 40):
        best = sorted((-(1.0 + (q % 3) * (i % 3)), i) for i in range(60) if i != q)[:25]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert got == want
    assert nearest_neighbours(df.where("vec_id > 60"), F.lit(True)).count() == 0


def test_neighbours_recall(spark, data_dir):
    df = spark.read.parquet(os.path.join(data_dir, "sf0.1", "embeddings.parquet"))
    got = defaultdict(set)
    for r in nearest_neighbours(df, F.col("vec_id") % 20 == 0).collect():
        got[r["query_id"]].add(r["vec_id"])
    data = df.orderBy("vec_id").toPandas()
    x, ids = np.stack(data["embedding"]).astype(float), data["vec_id"].to_numpy()
    right = 0
    for i in np.flatnonzero(ids % 20 == 0):
        score = x @ x[i]
        score[i] = -np.inf
        right += len(got[ids[i]] & set(ids[np.argsort(-score)[:20]]))
    assert right >= 0.9 * 20 * len(got) and len(got) == (ids % 20 == 0).sum()


def test_neighbours_recall_on_a_larger_table(spark, data_dir):
    given = np.stack(spark.read.parquet(os.path.join(data_dir, "sf0.1", "embeddings.parquet")).toPandas()["embedding"]).astype(float)
    # Made-up vectors with the spread of the given ones.
    x = np.random.default_rng(3).multivariate_normal(given.mean(axis=0), np.cov(given.T), 20_000)
    x = (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)
    df = spark.createDataFrame(pd.DataFrame({"vec_id": np.arange(len(x)), "embedding": list(x)}))
    got = defaultdict(set)
    for r in nearest_neighbours(df, F.col("vec_id") % 100 == 0).collect():
        got[r["query_id"]].add(r["vec_id"])
    scores = x[::100].astype(float) @ x.T.astype(float)
    scores[np.arange(200), np.arange(200) * 100] = -np.inf
    want = np.argsort(-scores, axis=1)[:, :20]
    assert np.mean([len(got[i * 100] & set(best)) / 20 for i, best in enumerate(want.tolist())]) > 0.99


# -- toxicity ---------------------------------------------------------------------------------

def test_network_gradients():
    rng, net = np.random.default_rng(0), toxicity.Network(1)
    net.w = {k: (v + rng.normal(0, 0.3, v.shape)).astype(np.float64) for k, v in net.w.items()}
    vectors, index, labels = rng.normal(size=(9, toxicity.WIDTH)), rng.integers(0, 9, (3, toxicity.WINDOW)), np.array([1, 0, 1])
    index[0, 40:] = index[1, 3:] = -1

    def loss():
        p = toxicity.sigmoid(net.scores(vectors, index))
        return -(labels * np.log(p) + (1 - labels) * np.log(1 - p)).mean()

    for k, g in net.gradients(vectors, index, labels).items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        value = net.w[k][at]
        ends = []
        for step in (1e-4, -1e-4):
            net.w[k][at] = value + step
            ends.append(loss())
        net.w[k][at] = value
        assert g[at] == pytest.approx((ends[0] - ends[1]) / 2e-4, rel=1e-3)


def test_toxic_texts_score_higher(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    scores = toxicity_report(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()
    toxic, clean = (scores[scores["toxic"] == label] for label in (1, 0))
    assert toxic["predicted"].mean() > 0.9 and clean["predicted"].mean() < 0.05


def test_training_in_a_task_gives_the_same_network(spark):
    rows = [(4, "fine day", 1), (1, "you idiot", 2), (2, "good day", 3), (3, "idiot again", 4), (5, None, 5), (None, "day", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic long")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 1), (4, 0), (5, 1), (6, 0), (None, 1), (2, None)], "doc_id long, toxic int")
    here = toxicity.train(["you idiot", "good day", "idiot again", "fine day"], np.array([1, 0, 1, 0]))
    there = toxicity.train_on_cluster(toxicity.training_sample(docs, labels))
    assert here.w.keys() == there.w.keys() and all(np.allclose(here.w[k], there.w[k]) for k in here.w)
    nothing = toxicity.train_on_cluster(toxicity.training_sample(docs, labels.limit(0)))
    assert toxicity.toxicity_scores(docs, nothing).where("toxicity > 0.3").count() == 0


def test_odd_texts_have_scores(spark):
    net = toxicity.train(["you idiot", "good day", "idiot again", "fine day"], np.array([1, 0, 1, 0]))
    rows = [(1, None, 5), (2, "", 5), (3, "x" * 100_000, 5), (None, "a day " * 20_000, 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxicity long")
    got = [(r["doc_id"], 0 <= r["toxicity"] <= 1) for r in toxicity.toxicity_scores(df, net).collect()]
    assert got == [(1, True), (2, True), (3, True), (None, True)]
    assert toxicity.toxicity_scores(df.limit(0), toxicity.train([], np.zeros(0, int))).count() == 0


def test_training_holds_gates_only_for_the_words_of_a_few_windows(monkeypatch):
    monkeypatch.setattr(toxicity, "LEAST_STEPS", 1)
    given, scores = [], toxicity.Network.scores

    def watched(net, vectors, index, keep=None):
        given.append(len(vectors) / index.size)
        return scores(net, vectors, index, keep)

    monkeypatch.setattr(toxicity.Network, "scores", watched)
    texts = [" ".join(f"w{i}x{j}" for j in range(toxicity.WINDOW)) for i in range(40)]
    toxicity.train(texts, np.arange(40) % 2)
    assert given and max(given) <= 1
