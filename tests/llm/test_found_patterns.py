"""Phrases, secrets and runs of words, against plain Python versions. All texts are made up for the tests."""

from __future__ import annotations

import base64
import bz2
import gzip
import lzma
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from txmine.llm import hidden_secrets, periodic_runs, phrases


def plain_phrases(rows, least=10, top=2000):
    total, count = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            count.update((lang, *words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = {p: a for p, a in count.items() if len(p) > 2 and a >= least}
    held = {q for p, b in found.items() if len(p) == 4 for q in (p[:3], p[:1] + p[2:]) if 2 * b >= found[q]}
    ranked = {}
    for p, a in found.items():
        if p not in held:
            parts = [(count[p[:k]], count[p[:1] + p[k:]]) for k in range(2, len(p))]
            score, _, left, right = min((1000000 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(parts))
            ranked.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), left, right))
    return sorted(
        (lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
        for lang, rows in ranked.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1)
    )


def test_phrases_equal_a_plain_count(spark, monkeypatch):
    draw = random.Random(5)
    parts = ["a", "B", "b", "c", "é", "dd ", ". ", ",", " ", " ", "\t", "\n", "x ", "y ", "  "]
    rows = [("".join(draw.choices(parts, k=draw.randint(0, 200))), draw.choice(["en", "de", None, ""])) for _ in range(200)]
    rows += [(None, "en"), ("", "fr"), ("a b " * 20_000, "en"), ("a b " * 20_000, "en")]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "text string, lang string, n long, words string")
    wanted = plain_phrases(rows, top=40)
    assert sorted(map(tuple, phrases.mine_phrases(docs, top=40).collect())) == wanted
    monkeypatch.setattr(phrases, "BLOCK", 30)  # candidates in many tries
    assert sorted(map(tuple, phrases.mine_phrases(docs, top=40).collect())) == wanted
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3])
@pytest.mark.parametrize("words", [1, 70, 300_000])
def test_a_trie_counts_what_it_holds(size, words):
    draw = np.random.default_rng(size)
    held = np.unique(draw.zipf(1.3, (5000, size)) % words, axis=0).astype(np.uint64)
    text, piece = (draw.zipf(1.3, 20_000) % words).astype(np.uint64), np.cumsum(draw.random(20_000) < 0.1)
    counts = Counter(tuple(text[i : i + size].tolist()) for i in range(20_001 - size) if piece[i] == piece[i + size - 1])
    assert phrases.count_phrases(phrases.build_trie(held), text, piece).tolist() == [counts[tuple(p)] for p in held.tolist()]


def in_url(data: bytes) -> bytes:
    return "".join(f"%{b:02X}" for b in data).encode()


WRAPPERS = {
    "url": in_url,
    "unicode": lambda data: "".join(f"\\u{b:04x}" for b in data).encode(),
    "base64": base64.b64encode,
    "gzip": lambda data: base64.b64encode(gzip.compress(data)),
    "bz2": lambda data: base64.encodebytes(bz2.compress(data)),
    "xz": lambda data: base64.urlsafe_b64encode(lzma.compress(data)).rstrip(b"="),
    "zlib": lambda data: in_url(zlib.compress(data)),
}


def test_secrets_are_found_below_any_layers():
    draw = random.Random(1)
    for _ in range(150):
        data = b"password=made-up-value"
        steps = draw.choices(list(WRAPPERS), k=draw.randint(1, 4))
        for step in steps:
            data = WRAPPERS[step](data)
        text = f"é before, {data.decode()}, after"
        found, complete = hidden_secrets.secrets_in(text)
        assert complete, steps
        assert any(f.kind == 0 and f.start >= 10 and f.stop <= 10 + len(data) for f in found), (steps, text)


def test_spans_of_plain_and_encoded_secrets(spark):
    key = "AKIA" + "MADEUP0123456789"
    texts = [
        f"é API_key: '{key}' secret=short token:abcdefgh",
        "x token%3A%20abcdefgh%2541 y",
        f"id {base64.b64encode(('see ' + key).encode()).decode()} end",
        "0123456789abcdef" * 2 + " " + "g" * 40,
        "secret=token:abcdefghijk",
        "paſſword=abcdefghijk toKen=abcdefghijk",
        None,
        "",
        "%2541" * 50_000 + "a b " * 100_000,
    ]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, complete int")
    rows = {r["doc_id"]: r for r in hidden_secrets.find_secrets(docs).collect()}
    spans = {i: [(s["kind"], texts[i][s["start"] : s["stop"]], s["layers"]) for s in r["secrets"]] for i, r in rows.items()}
    assert spans[0] == [("assign", f"API_key: '{key}", []), ("access", key, []), ("assign", "token:abcdefgh", [])]
    assert spans[1] == [("assign", "token%3A%20abcdefgh%2541", ["url"])]
    assert spans[2] == [("access", texts[2][3 + 4 * 8 // 6 : 3 + -(-24 * 8 // 6)], ["base64"])]
    assert spans[3] == [("hex", "0123456789abcdef" * 2, [])]
    assert [spans[i] for i in range(4, 9)] == [[]] * 5
    assert all(r["complete"] for r in rows.values())
    assert hidden_secrets.find_secrets(docs.limit(0)).count() == 0


def test_unpacked_data_beyond_the_limit_is_reported(spark):
    packed = base64.b64encode(gzip.compress(b"token=abcdefgh " + b"a b," * 3_000_000)).decode()
    docs = spark.createDataFrame([(1, packed)], "doc_id long, text string")
    row = hidden_secrets.find_secrets(docs, most_opened=5_000_000).first()
    assert not row["complete"] and [s["kind"] for s in row["secrets"]] == ["assign"]
    assert hidden_secrets.find_secrets(docs).first()["complete"]


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            stop = start
            while stop < len(words) - period and words[stop] == words[stop + period]:
                stop += 1
            if stop - start + period >= max(12, 2 * period):
                found.setdefault((start, stop - start + period), period)
            start = stop + 1
    return sorted(((a, n, q) for (a, n), q in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_equal_a_plain_scan():
    draw = random.Random(3)
    for turn in range(500):
        words, kinds = [], draw.choice([1, 2, 3, 5, 40])
        while len(words) < (500 if turn % 10 == 0 else draw.randint(0, 160)):
            part = [draw.randrange(kinds + draw.choice([0, 9])) for _ in range(draw.randint(1, 120 if turn % 10 == 0 else 40))]
            words += (part * 5)[: draw.randint(1, len(part) * 4)]
        assert periodic_runs.runs_of(np.array(words, np.int64)) == plain_runs(words), words


def test_runs_collapse_to_one_period(spark):
    texts = ["Start a b c  a b c\na b c a b c end", None, "", "x " * 200_000, "X x " * 6, "a b"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    rows = {r["doc_id"]: r for r in periodic_runs.collapse_runs(docs).collect()}
    assert [rows[i]["collapsed"] for i in range(6)] == ["Start a b c end", "", "", "x", "X x", "a b"]
    assert [tuple(r) for r in rows[0]["runs"]] == [(1, 12, 3)]
    assert [rows[i]["n_words"] for i in range(6)] == [14, 0, 0, 200_000, 12, 2]
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0
