"""URL rules, benchmark passages and secrets."""

from __future__ import annotations

import re
import time
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from stressline.llm import phrases, secrets, urls
from stressline.llm.storage import stored

JUDGED = [
    ("http://a.EXAMPLE.org/es/1?x#y", "a.example.org", "/es/1", "example.org/es/", "block"),
    ("https://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
    ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("x://com/de/", "com", "/de/", "com/de/", "block"),
    ("x://a.com/fr/?q=://b.com/de/", "a.com", "/fr/", "com/fr/", "allow"),
    ("x://a.org?/es/", "a.org", "", None, "allow"),
    ("http://example.net/de/", "example.net", "/de/", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("://", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_urls_are_judged_by_the_longest_rule(spark):
    rows = [(i, j[0], "mine") for i, j in enumerate(JUDGED)] * 2  # every page twice
    pages = spark.createDataFrame(rows, "page_id bigint, url string, host string")
    found = urls.judge_urls(pages, urls.rule_table(spark, urls.RULES)).select("page_id", "url", "host", "path", "rule", "verdict").collect()
    assert sorted((tuple(r) for r in found), key=lambda r: r[0]) == [(i, *j) for i, j in enumerate(JUDGED) for _ in range(2)]
    assert urls.judge_urls(pages.limit(0), urls.rule_table(spark, urls.RULES)).count() == 0


def test_passages_equal_brute_force(spark):
    random = np.random.default_rng(2)
    text = lambda n: " ".join(random.choice(["ab", "CD", "e1", "é", "xy", "zz", "q", "rs"], n))
    items = [(i, text(20)) for i in range(15)] + [(20, "short Item, here"), (21, None), (22, "..."), (23, text(13))]
    docs = [(i, f"{text(30)} {items[i % 15][1][: 20 + 3 * i]}; {text(9)}") for i in range(30)]
    docs += [(100, "A SHORT-item here."), (101, None), (102, ""), (103, items[0][1] + " " + items[0][1]), (104, "short item not here")]
    fold = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").replace("CD", "cd").replace("I", "i").replace("SHORT", "short").replace("A", "a"))
    expected = {}
    for d, t in docs:
        words, hit, found = fold(t), set(), set()
        for i, item in items:
            wanted = fold(item)
            width = min(13, len(wanted))
            for k in range(len(wanted) - width + 1 if width else 0):
                for at in range(len(words) - width + 1):
                    if words[at : at + width] == wanted[k : k + width]:
                        hit.update(range(at, at + width))
                        found.add(i)
        expected[d] = (len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words))
    frames = spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")
    for pass_bytes in (10**7, 300):  # one pass over the documents, and several
        rows = phrases.with_contamination(phrases.find_passages(*frames, pass_bytes=pass_bytes)).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"]), r.contaminated) for r in rows} == expected
        near = next(r for r in rows if r.doc_id == 104)
        assert near.near_items == [20] and near["items"] == []
    stored = phrases.index_words(frames[0]).checkpoint()  # one index serves any benchmark
    for i in (3, 20):
        found = phrases.search_index(stored, frames[1].where(f"item_id = {i}")).where("size(items) > 0").collect()
        assert {r.doc_id for r in found} == {d for d, e in expected.items() if i in e[2]}
    assert phrases.find_passages(frames[0], frames[1].limit(0)).where("size(items) > 0").count() == 0
    assert phrases.find_passages(frames[0].limit(0), frames[1]).count() == 0


# All credentials below are made up for these tests.
RANDOM_KEY = "q7Zt2LkX9vBn4RwYc8Hd3MfGs6Pj"


def test_secrets_of_known_forms_are_found():
    text = f'é My PASSWORD = "hunter22" token: abc\napi_key={"0a" * 12}, AKIA{"AB12" * 4} AKIASHORT'
    found = [(kind, text[a:b]) for kind, a, b in secrets.find_spans(text)]
    assert found == [
        ("assign", 'PASSWORD = "hunter22'), ("assign", f"api_key={'0a' * 12}"), ("hex", "0a" * 12), ("access", f"AKIA{'AB12' * 4}"),
    ]


def test_random_strings_are_found_and_harmless_ones_are_not():
    (kind, start, end), = secrets.find_spans(f"key {RANDOM_KEY} end")
    assert (kind, start, end) == ("entropy", 4, 4 + len(RANDOM_KEY))
    harmless = ["zzzzzzzzzzzzzzzzzzzzzzzzzzzz1", "123e4567-e89b-12d3-a456-426614174000", "some-long-page-title-from-2024", "Donaudampfschifffahrtsgesellschaft"]
    assert all(secrets.find_spans(t) == [] for t in [*harmless, "", None])


def test_random_part_beside_a_placeholder_is_found():
    key = "/live/sk9fJ3kQ2mZx81LpVt7"  # made up for this test
    for before, after in [("/example", ""), ("", "/placeholder"), ("xxxxxxxxxx", "=1234567890"), ("000000000000", "/example")]:
        (kind, start, end), = secrets.find_spans(before + key + after)
        assert kind == "entropy" and start >= len(before) and key[6:] in (before + key + after)[start:end]
    assert secrets.find_spans("/example/sk9fJ3kQ2m/placeholder/Zx81LpVt7") == []


def test_window_entropy_equals_a_full_count():
    random = np.random.default_rng(6)
    for _ in range(50):
        word = "".join(random.choice(list("abcdefXYZ0123456789"), 40))
        if secrets.character_class(word) != "alphanumeric" or secrets.ALLOWED.fullmatch(word):
            continue
        high = set()
        for i in range(21):
            window = word[i : i + 20]
            shares = np.array([window.count(c) for c in set(window)]) / 20
            if -(shares * np.log2(shares)).sum() >= secrets.MIN_ENTROPY["alphanumeric"] + 1e-9:
                high.update(range(i, i + 20))
        assert {i for a, b in secrets.entropy_spans(word) for i in range(a, b)} >= high


def test_masking_keeps_rows_and_columns(spark):
    docs = spark.createDataFrame([(1, f"a {RANDOM_KEY} b", "s"), (2, None, None), (3, "", "s"), (3, "", "s")], "doc_id bigint, text string, spans string")
    rows = secrets.mask_secrets(docs).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(1, "a <entropy removed> b", "s"), (2, None, None), (3, "", "s"), (3, "", "s")]
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def test_index_of_long_texts_is_read_in_small_files(spark):
    """A task reads as many rows at once as a file has, and each row of the index takes megabytes."""
    docs = spark.createDataFrame([(i, "word " * 800_000) for i in range(10)], "doc_id long, text string").coalesce(1)
    index = stored(phrases.index_words(docs), phrases.FILE_SEGMENTS)
    files = index.groupBy(F.input_file_name()).count().collect()
    assert sorted(r["count"] for r in files) == [2, 8]


def test_common_words_are_looked_up_in_bounded_memory():
    random = np.random.default_rng(5)
    text = " ".join(random.choice(["a", "b", "c"], 30_000)).encode()
    items = [(i, " ".join(random.choice(["a", "b", "c"], 13))) for i in range(400)]
    items.append((400, " ".join(text.decode().split()[500:513])))
    postings, passages = phrases._postings([text]), phrases.Passages(items)
    tracemalloc.start()
    found = phrases._search(*postings, passages, 0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert 400 in found[0][2] and (500, 513) in [(max(a, 500), min(b, 513)) for a, b in found[0][1]]
    assert peak < 100_000_000


def test_stages_send_large_rows_in_small_batches(spark):
    settings = [f"spark.sql.execution.arrow.{name}" for name in ("maxRecordsPerBatch", "maxBytesPerBatch")]
    before = {name: spark.conf.get(name) for name in settings}
    try:
        corpus_pipeline.with_small_batches(spark)
        rows = spark.range(0, 24, 1, 1).select(F.expr("repeat(cast(id % 10 as string), 1000000)").alias("text"))

        def sizes(batches):
            for batch in batches:
                yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

        found = [r["size"] for r in rows.mapInArrow(sizes, "size bigint").collect()]
        assert sum(found) >= 24_000_000 and max(found) < corpus_pipeline.BATCH_BYTES + 2_000_000
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_words_are_indexed_all_at_once():
    """Where each word stands is found in less time than it takes to go through the words one by one to list them."""
    random = np.random.default_rng(6)
    texts = [" ".join(f"Word{n}," for n in random.integers(0, 100_000, 20_000)).encode() for _ in range(20)] + [b"", b" ! "]

    def seconds(work) -> float:
        times = []
        for _ in range(5):
            began = time.process_time()
            work(texts)
            times.append(time.process_time() - began)
        return min(times)

    assert seconds(phrases._postings) < seconds(lambda texts: sorted(set().union(*map(phrases.words, texts))))
    terms, counts, steps, lengths = phrases._postings(texts)
    places = np.split(np.cumsum(steps), np.cumsum(counts)[:-1])
    expected: dict[bytes, list[int]] = {}
    for i, word in enumerate(w for t in texts for w in phrases.words(t)):
        expected.setdefault(word, []).append(i)
    assert {word: found.tolist() for word, found in zip(terms.to_pylist(), places)} == expected
    assert lengths.tolist() == [20_000] * 20 + [0, 0]
