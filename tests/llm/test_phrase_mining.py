"""Collocations against a count of every phrase."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from stressline.llm import phrase_mining

DOCS = "doc_id bigint, text string, lang string, phrase string, score string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def counted(docs, least, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, 6):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    rows = []
    for lang, f in counts.items():
        scored = []
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for p, a in candidates.items():
            longer = [q for q in candidates if len(q) > len(p) and candidates[q] >= a]
            if any(q[i : i + len(p)] == p for q in longer for i in range(len(q) - len(p) + 1)):
                continue
            score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(rows)


@pytest.fixture(scope="module")
def docs():
    random = np.random.default_rng(7)
    words = [*"abcdefgh", "Ü", "ß", "x\xa0y", "\x00", "-", "É"]
    fixed = ["one two three four", "One two three", "p q r s t u v", "same same same same same same", "é\tA"]
    ends = [". ", ",", ";", "\n", ":!\r?\x0b", " \x0c"]
    rows = []
    for i in range(400):
        parts = [fixed[random.integers(5)] if random.random() < 0.3 else words[int(random.integers(14) * random.random())] for _ in range(40)]
        text = "".join(part + (ends[random.integers(6)] if random.random() < 0.1 else " ") for part in parts)
        rows.append((text, [None, "en", "en", "en", "fr", ""][i % 6]))
    return [*rows, (None, "en"), ("", "en"), (" \t.", None), ("a b " * 30_000, "en"), ("rare words only here", "de")] + [rows[3]] * 50


@pytest.mark.parametrize("run", [phrase_mining.RUN, 500])
def test_collocations_equal_a_count_of_all_phrases(spark, docs, monkeypatch, run):
    monkeypatch.setattr(phrase_mining, "RUN", run)
    table = spark.createDataFrame([(i, *d, "x", "y") for i, d in enumerate(docs)], DOCS).repartition(5)
    for least, top in ((30, 2000), (5, 40)):
        found = phrase_mining.mine_phrases(table, least=least, top=top).collect()
        assert sorted(map(tuple, found)) == counted(docs, least, top)


def test_collocations_of_nothing(spark):
    assert phrase_mining.mine_phrases(spark.createDataFrame([], DOCS)).count() == 0


def test_scores_beyond_64_bits_are_exact(spark):
    a, n, l, r = 3 * 10**10 + 7, 9 * 10**12 + 1, 4 * 10**10 + 3, 5 * 10**10 + 9
    row = spark.createDataFrame([(a, n, l, r)], "a bigint, n bigint, l bigint, r bigint").select(phrase_mining.cut_score()).first()
    assert row[0] == 1000 * a * n // (l * r)
