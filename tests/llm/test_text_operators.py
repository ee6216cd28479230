"""The text operators on small rows built here, against plain Python versions."""

from __future__ import annotations

import os
import random
import re
import time
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from txmine.llm import decontaminate, fingerprints, html_extract, licenses, line_dedup, ngram_join, ngram_model, subwords, toxicity, url_filter
from txmine.llm.text import all_words, word_hash

SCHEMA = "doc_id long, text string, lang string, hash string, window int"
LETTERS = [a + b for a in "bcdfghklmnprstvw" for b in "aeiou"]


def prose(draw: random.Random, words: int) -> list[str]:
    return ["".join(draw.choices(LETTERS, k=draw.randint(2, 4))) for _ in range(words)]


def frame(spark, texts):
    """Documents with two extra columns whose names operators may use inside."""
    return spark.createDataFrame([(i, t, "en", "x", 1) for i, t in enumerate(texts)], SCHEMA)


def lowered(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_words_match_a_regular_expression():
    texts = ["Hello  wOrld\n\tfoo", None, "", " é x", "a", "y" * 300_000 + " End"]
    found = all_words(pa.array(texts))
    expected = [(i, word_hash(w)) for i, t in enumerate(texts) for w in re.findall(r"[^\x20\x09-\x0D]+", lowered(t))]
    assert list(zip(found.doc.tolist(), found.hash.tolist(), strict=True)) == expected


def test_later_repeated_lines_go_and_the_rest_stays(spark):
    shared = "One line here.\nTwo lines here.\nThree lines here.\n"
    texts = [f"Start.\n{shared}End.", f"Other.\n{shared}Last.", None, "", "One line here.\nTwo lines here.", shared.replace("\n", " ").upper()]
    out = {r["doc_id"]: r for r in line_dedup.remove_repeated_lines(frame(spark, texts)).collect()}
    assert [out[i]["text"] for i in range(6)] == [texts[0], "Other.\nLast.", None, "", texts[4], ""]
    assert out[1]["hash"] == "x" and out[1]["removed_bytes"] == len(shared)
    assert line_dedup.remove_repeated_lines(frame(spark, [])).count() == 0


def test_shared_passages_of_51_words_go_whatever_their_lines(spark):
    """One sentence without an end, in other surroundings and line breaks."""
    draw = random.Random(11)
    texts, passages = [], [prose(draw, 51) for _ in range(60)]
    for joint in (" ", "\n"):
        texts += [" ".join(prose(draw, draw.randint(0, 60))) + " " + joint.join(p) + " " + " ".join(prose(draw, 40)) for p in passages]
    out = {r["doc_id"]: r for r in line_dedup.remove_repeated_lines(frame(spark, texts)).collect()}
    assert all(out[i]["text"] == texts[i] for i in range(60))
    for i, passage in enumerate(passages, 60):
        left = out[i]["text"].split()
        gone = len(texts[i].split()) - len(left)
        assert line_dedup.RUN <= gone <= 51 and set(texts[i].split()) - set(left) <= set(passage)


def test_fingerprints_add_up_over_paragraphs(spark):
    row = spark.createDataFrame([("a b.\nc d.\n", "c d.\na b.\n", "a b.\n", "c d.\n", "x")], "a string, b string, p string, q string, r string")
    f = {c: fingerprints.fingerprint(F.col(c)) for c in row.columns}
    empty = fingerprints.fingerprint(F.lit(None).cast("string"))
    whole = fingerprints.added(f["a"], empty)
    got = row.select(
        f["a"] == f["b"], whole == fingerprints.added(f["p"], f["q"]), fingerprints.taken_out(whole, f["p"]) == f["q"], f["a"] == f["r"]
    ).first()
    assert tuple(got) == (True, True, True, False)


def test_fingerprints_ignore_order_without_a_last_line_feed(spark):
    texts = ["x y\nA b. C d.\nz", "z\nC d.\nx y\nA b.", "A b. z\nC d. x y", "x y\nA b. C d."]
    rows = frame(spark, texts).select("doc_id", fingerprints.as_text(fingerprints.fingerprint(F.col("text"))).alias("f")).collect()
    f = {r["doc_id"]: r["f"] for r in rows}
    assert f[0] == f[1] == f[2] != f[3]


def test_license_notices(spark):
    texts = ["Words.\nReleased under the MIT license\nMore.", "All rights reserved.", None, "", "licensed under the apache license version 2.0"]
    out = {r["doc_id"]: r["licenses"] for r in licenses.licensed_documents(frame(spark, texts)).collect()}
    assert out == {0: ["MIT"], 1: [], 2: [], 3: [], 4: ["Apache-2.0"]}


def test_benchmark_items_are_found_within_the_edit_bound(spark):
    draw = random.Random(3)
    items = [" ".join(prose(draw, 30)) for _ in range(20)]
    texts, planted = [None, "", "short", " ".join(prose(draw, 400))], {}
    for i, item in enumerate(items):
        edits = int(len(item) * decontaminate.EDIT_RATE)
        changed = list(item)
        for at in draw.sample(range(len(item)), edits if i % 2 else 0):
            changed[at] = "#"
        planted[len(texts)] = i
        texts.append(" ".join([*prose(draw, 50), "".join(changed).upper(), *prose(draw, 50)]))
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "tiny")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.benchmark_leaks(frame(spark, texts), benchmark).collect()}
    assert found == set(planted.items())


def test_pair_model_is_a_distribution_and_knows_its_texts(spark):
    docs = frame(spark, ["a b a c", "a b b", "c a b d e", "", None, "A b c"])
    model = ngram_model.fit_pair_model(docs)
    words = np.array([word_hash(w) for w in "abcde"] + [int(ngram_model.END), 12345 << 30], np.uint64)
    for before in "abe":
        chance = 10 ** model.log10(np.full(len(words), word_hash(before), np.uint64), words)
        assert chance.sum() == pytest.approx(1)
    rows = {r["doc_id"]: r for r in ngram_model.score_texts(docs, model).collect()}
    assert rows[0]["n_tokens"] == rows[0]["n_known"] == 5 and rows[3]["n_tokens"] == 1
    assert rows[3]["score"] == rows[4]["score"]


def test_toxicity_on_held_out_texts(spark):
    """Invented words stand for insults."""
    draw = random.Random(5)
    texts = [" ".join(prose(draw, 40)) for _ in range(900)]
    labels = [(i, int(i % 5 == 0)) for i in range(900)]
    texts = [f"{t} {draw.choice(['zoxx', 'quzz', 'jaxx'])} end" if i % 5 == 0 else t for i, t in enumerate(texts)]
    docs = frame(spark, [*texts, None, ""])
    network = toxicity.fit_toxicity(docs, spark.createDataFrame(labels[:600], "doc_id long, toxic int"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, network).collect()}
    right = sum((scores[i] >= 0.3) == bool(toxic) for i, toxic in labels[600:])
    assert right >= 285 and scores[900] == scores[901] < 0.3
    assert toxicity.without_toxic(docs, network).columns == docs.columns


def test_pieces_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        vocabulary = subwords.MergeVocabulary(file.read())
    library, draw = sentencepiece.SentencePieceProcessor(model_file=path), random.Random(1)
    for _ in range(500):
        text = "".join(draw.choices("ab the  \n\t▁éñ日本😀1234.,<s></s>\r\x00ing tion", k=draw.randint(1, 40)))
        ids = [i for w in vocabulary.split((subwords.SPACE + text).replace(" ", subwords.SPACE)) for i in vocabulary.encode(w)]
        assert ids == library.encode(text) and vocabulary.decode(ids) == library.decode(ids)
    words = ["".join(draw.choices("▁aethingñéos", k=draw.choice([1, 2, 5, 12, subwords.SHORT, 90]))) for _ in range(2000)]
    words = [w for text in words for w in vocabulary.split(text)] + ["日", "\n", "a", "▁▁▁▁▁"]
    assert vocabulary.encode_words(words) == [vocabulary.encode(w) for w in words]
    assert vocabulary.encode_words([]) == []


def test_longest_url_rule_wins(spark):
    rules = [("org", "/", "allow"), ("a.org", "/x", "block"), ("a.org", "/x/y", "allow")]
    urls = ["http://WWW.a.org/xz?q", "http://a.org/x/y#f", "http://b.org/x", "http://a.org", "http://xa.org/x", None, "a.org/x", "", "s://a.org/q"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    out = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, rules, "allow").collect()}
    expected = [("a.org/x", "block"), ("a.org/x/y", "allow"), ("org/", "allow"), (None, "allow"), ("org/", "allow")]
    assert [out[i] for i in range(9)] == [*expected, (None, "allow"), (None, "allow"), (None, "allow"), ("org/", "allow")]


def test_main_text_of_pages():
    """An invented page."""
    page = (
        "<title>T</title><nav><a href=/>Home</a></nav><article><h1>Head &amp;  line</h1><p>First<br>part.<p>To.</p>"
        "<div class='comments'><p>I liked this.</p></div></article><footer>&copy; me</footer><script>var t='</p>'</script>"
    )
    assert html_extract.main_text(page) == "Head & line\nFirst part.\nTo."
    assert html_extract.main_text(None) == html_extract.main_text("") == html_extract.main_text("<p") == ""


def test_names_of_surroundings_do_not_hide_the_article():
    """Invented pages."""
    article = "<h1>Head</h1><p>First part.</p><div class='comments'><article><p>I liked this.</p></article></div>"
    pages = [
        f"<body class='has-sidebar'><nav>Home</nav><article>{article}</article></body>",
        f"<article class='post comments-open'>{article}</article>",
        f"<div class='sidebar-layout'><p>Buy now</p><article>{article}</article></div>",
        f"<form id='page'><main><div class='with-widget'><article>{article}</article></div></main></form>",
    ]
    assert [html_extract.main_text(page) for page in pages] == ["Head\nFirst part."] * 4
    text = " ".join(["word"] * 60) + "."
    assert html_extract.main_text(f"<div class='share-layout'><p>{text}</p></div>") == text


def test_minimum_cut_equals_trying_all_labels():
    draw = random.Random(2)
    for _ in range(60):
        n = draw.randint(1, 8)
        scores = [draw.uniform(-2, 2) for _ in range(n)]
        edges = [(a, b, draw.random()) for a, b in combinations(range(n), 2) if draw.random() < 0.5]

        def cost(kept, scores=scores, edges=edges):
            wrong = sum(abs(s) for s, k in zip(scores, kept, strict=True) if (s > 0) != k)
            return wrong + sum(c for a, b, c in edges if kept[a] != kept[b])

        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert cost(html_extract.minimum_cut(scores, edges)) == pytest.approx(best)


@pytest.mark.parametrize("words", [20, 60, 200])
@pytest.mark.parametrize("place", ['div class="comments"', 'div id="sidebar"', 'div class="advert"', 'section class="cookie-notice"', 'div class="newsletter"', "form"])
def test_surroundings_go_at_any_length(place, words):
    """Inside an article, beside it, and on a page without an article element."""
    draw = random.Random(words)
    body, other = (" ".join(prose(draw, n)) + "." for n in (80, words))
    extra = f"<{place}><p>{other}</p></{place.split()[0]}>"
    for page in (f"<article><p>{body}</p>{extra}</article>", f"<article><p>{body}</p></article>{extra}", f"<div><p>{body}</p></div>{extra}"):
        assert html_extract.main_text(f"<html><body>{page}</body></html>") == body


def test_broken_pages_keep_their_text_and_take_linear_time():
    assert html_extract.main_text("<p>Hello</p>") == "Hello"
    assert html_extract.main_text("<a name=x><p>One short line.</p><p>Another short line.</p>") == "One short line.\nAnother short line."
    before = time.process_time()
    assert html_extract.main_text("<p>Some text.</p>" + "<a " * 350_000) == "Some text."
    assert html_extract.main_text("<p>Some text.</p>" + "<a x='\"" * 150_000) == "Some text."
    assert time.process_time() - before < 10


def groups_by_all_pairs(texts) -> dict[int, tuple[int, int]]:
    """Set size and smallest linked row of each text, every pair compared."""
    sets = []
    for t in texts:
        w = lowered(t).split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def similar_groups(spark, texts) -> dict[int, tuple[int, int]]:
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.similar_groups(frame(spark, texts)).collect()}


def test_similar_groups_equal_all_pairs(spark):
    draw = random.Random(9)
    passage, texts = prose(draw, 60), [None, "", "one two", "One  two", "a"]
    for _ in range(40):
        own = prose(draw, draw.choice([15, 80, 200]))
        texts += [" ".join(own), " ".join(own + passage)]
        for _ in range(draw.randint(0, 4)):
            copy = list(own)
            copy[draw.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    assert similar_groups(spark, texts) == groups_by_all_pairs(texts)


def test_similar_groups_among_unlike_texts_with_one_passage(spark):
    """A passage that fills most of many texts, and copies with so many edits
    that only some of them link directly."""
    draw = random.Random(10)
    passage, base = prose(draw, 60), prose(draw, 150)
    texts = [" ".join(prose(draw, draw.randint(4, 16)) + passage + prose(draw, draw.randint(0, 6))) for _ in range(150)]
    for _ in range(120):
        copy = list(base)
        for _ in range(draw.randint(1, 5)):
            copy[draw.randrange(len(copy))] = prose(draw, 1)[0]
        texts.append(" ".join(copy))
    draw.shuffle(texts)
    assert similar_groups(spark, texts) == groups_by_all_pairs(texts)


def test_windows_of_one_text_take_no_memory_for_its_neighbours():
    column = pa.array(["One line. Two lines. Three lines.\n", "word " * 4_000_000])
    line_dedup._windows(column[:1], 3)
    tracemalloc.start()
    found = line_dedup._windows(column[:1], 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found[0]) == 1
    assert peak < 1_000_000


def test_copies_with_many_edits_are_not_all_candidates(spark, monkeypatch):
    """Texts made from one by so many edits that hardly any link directly."""
    draw = random.Random(11)
    base, texts, pairs, check = prose(draw, 150), [], [], ngram_join._maybe_close
    for _ in range(150):
        copy = list(base)
        for at in draw.sample(range(150), draw.randint(5, 8)):
            copy[at] = "".join(prose(draw, 3))
        texts.append(" ".join(copy))
    monkeypatch.setattr(ngram_join, "_maybe_close", lambda p, *rest: pairs.append(p.count()) or check(p, *rest))
    assert similar_groups(spark, texts) == groups_by_all_pairs(texts)
    assert sum(pairs) < 10 * len(texts), pairs
