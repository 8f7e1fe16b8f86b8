"""Language labels, toxicity and text scores on small made-up corpora."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import numpy as np
import pytest

from stressline.llm import languages, mixing, toxicity

ENGLISH = "the quick house stands near that river and they would often walk there with their friends after work".split()
GERMAN = "das schnelle haus steht nahe dem fluss und sie gingen oft dorthin mit ihren freunden nach der arbeit".split()


def texts(words, n, random, length=30):
    return [" ".join(random.choice(words, length)) for _ in range(n)]


def test_forward_backward_equals_enumeration():
    random = np.random.default_rng(0)
    scores, transitions = random.normal(size=(1, 5, 3)), random.normal(size=(3, 3))
    expected, pairs, total = np.zeros((5, 3)), np.zeros((3, 3)), 0.0
    for path in itertools.product(range(3), repeat=4):
        weight = math.exp(sum(scores[0, t, k] for t, k in enumerate(path)) + sum(transitions[a, b] for a, b in zip(path, path[1:])))
        total += weight
        for t, k in enumerate(path):
            expected[t, k] += weight
        for a, b in zip(path, path[1:]):
            pairs[a, b] += weight
    marginals, found = languages.forward_backward(scores, np.array([4]), transitions)  # the fifth word is padding
    assert np.allclose(marginals[0], expected / total) and np.allclose(found, pairs / total)


@pytest.fixture(scope="module")
def language_model():
    random = np.random.default_rng(1)
    samples = [("en", t) for t in texts(ENGLISH, 50, random)] + [("de", t) for t in texts(GERMAN, 50, random)]
    return languages.fit_languages(samples, chains=2000, epochs=1)


def test_languages_of_unseen_and_odd_texts(spark, language_model):
    random = np.random.default_rng(2)
    rows = [(i, t, "en") for i, t in enumerate(texts(ENGLISH, 20, random, 12))] + [(100 + i, t, "de") for i, t in enumerate(texts(GERMAN, 20, random, 12))]
    rows += [(200, None, "und"), (201, "", "und"), (202, "12 !? …", "und"), (203, "the " * 30_000, "en")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score string")
    found = {r.doc_id: r for r in languages.label_languages(docs, language_model).collect()}
    assert {i: r.lang_pred for i, r in found.items()} == {i: lang for i, _, lang in rows}
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = languages.learn_languages(docs.selectExpr("doc_id", "cast(null as string) as lang", "text"))
    assert {r.lang_pred for r in languages.label_languages(docs, nothing).collect()} == {"und"}


def test_words_of_a_mixed_text_keep_their_language(language_model):
    shares = languages.Labeller(language_model).shares([" ".join(ENGLISH[:9] + GERMAN[:9]).encode()])[0]
    assert np.allclose(shares, 0.5, atol=0.12)


def test_toxic_texts_rank_first(spark):
    random = np.random.default_rng(3)
    clean = texts(ENGLISH, 600, random)
    toxic = [t + " " + random.choice(["vileword", "vilewords", "nastyword"]) for t in texts(ENGLISH, 150, random)]
    hidden = toxic[:75]  # toxic but never confirmed
    model = toxicity.fit_toxicity([t.encode() for t in toxic[75:]], [t.encode() for t in clean + hidden], 0.11)
    rows = [(i, t) for i, t in enumerate(["the house VILEWORD", "the house", "", None, "the house"])]
    scores = [r.score for r in toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id bigint, text string"), model).orderBy("doc_id").collect()]
    assert scores[0] > toxicity.THRESHOLD > max(scores[1:]) and scores[1] == scores[4]
    assert toxicity.fit_toxicity([], [], 0.2).scores([b"any", b""]).tolist() == pytest.approx([0.2, 0.2])


def test_text_scores_equal_word_frequencies_and_prefer_learned_text(spark, monkeypatch):
    monkeypatch.setattr(mixing, "HEAD_WORDS", 5)  # so that most words take the join
    random = np.random.default_rng(4)
    rows = [(i, t, i % 5 != 1) for i, t in enumerate(texts(ENGLISH, 60, random))]
    rows += [(100, " ".join(ENGLISH[:10]), False), (101, " ".join(w[::-1] for w in ENGLISH[:10]), False), (102, None, True), (103, "", False), (104, "The\x0bTHE", True)]
    words = {i: [w.lower() for w in (t or "").split()] + [None] for i, t, _ in rows}
    counts = Counter(w for i, _, learn in rows if learn for w in words[i])
    total, distinct = sum(counts.values()), len(counts)
    found = {r.doc_id: r for r in mixing.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string, learn boolean")).collect()}
    for i, tokens in words.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in tokens)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
        assert found[i].base_score == pytest.approx(base)
    assert found[101].score < found[100].score < 0


def mixing_model(texts, others):
    """Strings of all texts with their counts in the first ones, the short contexts, weights and map."""
    learned, held_out = (mixing.byte_strings(t)[0] for t in (texts, others))
    strings, n = mixing.add_equal(np.append(learned, held_out), np.repeat([1, 0], [len(learned), len(held_out)]))
    short = mixing.short_contexts(*mixing.add_equal(mixing.pairs_of(strings, mixing.SHORT), n))
    return strings, n, short, *mixing.learn_mixing(lambda weights: mixing.learning_sums(strings, n, short, weights))


def test_bit_probabilities_of_all_next_bytes_sum_to_one():
    every = [b"th" + bytes([b]) for b in range(256) if not bytes([b]).isspace() and not 65 <= b <= 90]
    strings, *model = mixing_model([b"the then the", b"than the"], every)
    start = mixing.byte_strings([b"th"])[0][2] & ~255  # what comes after "th" at the start of a text
    missing = start + np.setdiff1d(np.arange(256), strings[strings & ~255 == start] & 255)
    by = np.argsort(np.append(strings, missing))
    strings, n = np.append(strings, missing)[by], np.append(model[0], np.zeros(len(missing), int))[by]
    short = mixing.short_contexts(*mixing.add_equal(mixing.pairs_of(strings, mixing.SHORT), n))
    scores = mixing.string_scores(strings, n, short, *model[2:])
    assert (strings & ~255 == start).sum() == 256
    assert (10 ** scores[strings & ~255 == start]).sum() == pytest.approx(1)


def test_every_context_has_its_own_counts():
    random = np.random.default_rng(5)
    text = bytes(random.choice(list(b"abcdefghijklmnopqrstuvwxyz0123456789"), 300_000))  # over 2 million different contexts of bits
    strings, n = np.unique(mixing.byte_strings([text])[0], return_counts=True)
    short = mixing.short_contexts(*mixing.add_equal(mixing.pairs_of(strings, mixing.SHORT), n))
    found = np.concatenate([counts for _, counts in mixing.evidence(strings, n, short)])
    for k, order in enumerate(mixing.ORDERS):
        exact = Counter(text[i - order : i] for i in range(order, len(text) + 1))
        for i in random.integers(0, len(strings), 300):
            last = bytes(int(strings[i]) >> 8 * (7 - back) & 255 for back in range(order, 0, -1))
            if not {0, 32} & set(last):
                assert found[i, 0, k] == exact[last]


def test_scores_do_not_depend_on_how_strings_are_spread(spark, monkeypatch):
    random = np.random.default_rng(6)
    rows = [(i, t, i % 5 != 1) for i, t in enumerate(texts(ENGLISH + GERMAN, 80, random))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, learn boolean")
    strings, n, short, *model = mixing_model([t.encode() for _, t, learn in rows if learn], [t.encode() for _, t, learn in rows if not learn])
    score = dict(zip(strings.tolist(), mixing.string_scores(strings, n, short, *model)))
    monkeypatch.setattr(mixing, "HEAD_STRINGS", 50)  # so that most strings take the join
    found = {r.doc_id: r.score for r in mixing.score_texts(docs).collect()}
    assert found == pytest.approx({i: sum(score[s] for s in mixing.byte_strings([t.encode()])[0].tolist()) for i, t, _ in rows})


def test_order_of_words_counts(spark):
    rows = [(i, "red fox ran far", True) for i in range(30)] + [(100, "red fox ran far", False), (101, "far ran fox red", False)]
    found = {r.doc_id: r for r in mixing.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string, learn boolean")).collect()}
    assert found[100].base_score == pytest.approx(found[101].base_score)
    assert found[100].score > found[101].score + 1


def test_samples_stay_bounded_when_texts_repeat(spark):
    copies = spark.range(40_000).selectExpr("id as doc_id", "'one text' as text", "if(id % 2 = 0, 'en', 'fr') as lang")
    rare = spark.createDataFrame([(50_000, "langer Text " * 9000, "de")], "doc_id bigint, text string, lang string")
    found = languages.training_rows(copies.union(rare), 100).groupBy("lang").agg({"text": "count"}).collect()
    sizes = dict(map(tuple, found))
    assert sizes["de"] == 1 and 50 < sizes["en"] < 200 and 50 < sizes["fr"] < 200
    assert 50 < len(toxicity._sampled(copies, 100)) < 200
    assert len(toxicity._sampled(rare, 100)) == 1
