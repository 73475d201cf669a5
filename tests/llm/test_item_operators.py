"""Search, decontamination and source audit against brute-force versions, on built rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from carelens.llm import decontamination, item_search, item_texts, source_audit

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, items string, n_words string, term string"


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def rows():
    """Random prose with ties, repeats, nulls, marks, other scripts and a very long text."""
    chance = random.Random(2)
    vocabulary = ["Ab", "b2", "c", "straße", "日本語", "e", "İx", "g h", "z9"]
    text = lambda n: "".join(chance.choice(vocabulary) + chance.choice([" ", "-", "\n", "... "]) for _ in range(n))
    out = [(i, text(chance.choice([0, 3, 12, 40])), chance.choice(["en", "de", None]), chance.choice(["a", "b", "c", None])) for i in range(300)]
    out += [(300, text(60_000), "en", "a"), (301, None, "en", "b"), (302, " !? ", "fr", "d"), (None, out[5][1], "de", "a"), out[7], out[7]]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA).repartition(7)


@pytest.fixture(scope="module")
def items(spark, rows):
    texts = [" ".join(WORD.findall(rows[300][1])[i:i + 14]) for i in (5, 700, 703)] + ["C; e?", "c", "unheard of", "", None, "ab ab b2", "c"]
    return spark.createDataFrame([(i if i != 3 else None, t) for i, t in enumerate(texts)], "item_id long, text string")


@pytest.fixture(params=["one block", "many blocks"])
def blocks(request, monkeypatch):
    if request.param == "many blocks":
        monkeypatch.setattr(item_texts, "BLOCK_ITEMS", 3)


def test_best_documents(docs, items, rows, blocks):
    held = [(doc, Counter(WORD.findall(lower(text)))) for doc, text, *_ in rows]
    n_docs, total = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    holders = Counter(t for _, c in held for t in c)
    want = []
    for item, text in map(tuple, items.collect()):
        scored = []
        for doc, counts in held:
            middle = 75 + 25 * counts.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10 ** 9 * counts[t] // (1000 * counts[t] + 12 * middle))
                        for t in WORD.findall(lower(text)) if t in counts)
            scored += [(-score, doc is None, doc)] if score > 0 else []
        want += [(item, i + 1, doc, -score) for i, (score, _, doc) in enumerate(sorted(scored, key=lambda s: (s[0], s[1], s[2] or 0))[:20])]
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(map(tuple, item_search.best_documents(docs, items).collect()), key=key) == sorted(want, key=key)


def test_items_found_in_documents(docs, items, rows, blocks):
    windows = defaultdict(set)
    for item, text in map(tuple, items.collect()):
        words = WORD.findall(lower(text))
        length = min(10, len(words))
        for i in range(len(words) - length + 1) if words else ():
            windows[tuple(words[i:i + length])].add(item)
    want = []
    for doc, text, *_ in rows:
        words, hit, found = WORD.findall(lower(text)), set(), set()
        for length in {len(w) for w in windows}:
            for i in range(len(words) - length + 1):
                if there := windows.get(tuple(words[i:i + length])):
                    hit |= set(range(i, i + length))
                    found |= there
        want.append((doc, len(words), sorted(hit), sorted(str(i) for i in found if i is not None)))
    got = [(r.doc_id, r.n_words, [i for s in r.spans for i in range(s.start, s.end)], r["items"]) for r in decontamination.find_items(docs, items).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr) and any(len(w[2]) > 10 for w in want)


def test_window_search_compares_in_full():
    search, = decontamination.window_searches([[b"a", b"b", b"c", b"d"], [b"x", b"b", b"c", b"d"]])
    assert list(search.find(b"a b c d y b c d x b c d".split())) == [(0, {0}), (8, {1})]


def test_source_divergence(docs, rows, monkeypatch):
    monkeypatch.setattr(source_audit, "CELLS_AT_ONCE", 8)
    counts, holders, lang_counts = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = TERM.findall(lower(text))
        counts[lang or "", source or ""].update(terms)
        lang_counts[lang or ""].update(terms)
        holders[lang or ""].update(set(terms))
    want = set()
    for lang in lang_counts:
        kept = [t for t, n in holders[lang].items() if n >= 30]

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10 ** 9 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept}

        of = {s: shares(c) for (there, s), c in counts.items() if there == lang}
        whole = shares(lang_counts[lang])
        for source, own in of.items():
            pairs = sorted((-sum(abs(own[t] - other[t]) for t in kept), s.encode(), s) for s, other in of.items() if s != source)
            terms = sorted((whole[t] - own[t], t.encode(), t) for t in kept if counts[lang, source][t] and own[t] > whole[t])[:3]
            want |= {(lang, source, part, item, -value, i + 1) for part, found in (("pair", pairs), ("term", terms))
                     for i, (value, _, item) in enumerate(found)}
    got = [tuple(r) for r in source_audit.divergence(docs, top_terms=3).collect()]
    assert set(got) == want and len(got) == len(want)


def test_skyband_holds_every_possible_winner():
    chance = np.random.default_rng(4)
    count, elsewhere, term = chance.integers(0, 40, 3000), chance.integers(0, 40, 3000), chance.permutation(3000)
    dominated = ((count >= count[:, None]) & (elsewhere <= elsewhere[:, None]) & (term < term[:, None])).sum(axis=1)
    assert sorted(source_audit.skyband(count, elsewhere, term, 5)) == np.flatnonzero(dominated < 5).tolist()


def test_empty_tables(spark, docs, items):
    no_docs, no_items = docs.limit(0), items.limit(0)
    assert item_search.best_documents(no_docs, items).count() == item_search.best_documents(docs, no_items).count() == 0
    assert decontamination.find_items(no_docs, items).count() == source_audit.divergence(no_docs).count() == 0
    assert decontamination.find_items(docs, no_items).where("size(spans) = 0").count() == docs.count()
