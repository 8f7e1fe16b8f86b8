"""Near-duplicate documents and vectors, and repeated passages, against brute-force results."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from stressline.llm import embeddings, minhash, substrings
from stressline.llm.components import connected_components

DOCS = "doc_id bigint, text string, n_shingles string"  # one extra column named like a result column


def sentence(random, n):
    return " ".join("".join(random.choice(list("abcdefgh"), 4)) for _ in range(n))


def groups(nodes, links):
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        low, high = sorted((top(a), top(b)))
        root[high] = low
    return {n: top(n) for n in nodes}


@pytest.fixture(scope="module")
def texts():
    random = np.random.default_rng(3)
    base = [sentence(random, 60) for _ in range(12)]
    rows = [(i, t) for i, t in enumerate(base)]
    for copy in range(40):  # near copies of one text, each with a few words changed
        words = base[0].split()
        for _ in range(copy % 4):
            words[random.integers(60)] = "changed" + str(copy)
        rows.append((100 + copy, " ".join(words)))
    rows += [(200, base[3].upper()), (201, base[4] + " " + base[5]), (202, base[5][:180] + sentence(random, 8))]
    rows += [(300, None), (301, ""), (302, " \n\t"), (303, "two words"), (304, "Two  words"), (305, "ümlaut é ß"), (306, "a " * 20_000)]
    return rows


def test_near_duplicates_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], DOCS)
    sets = {}
    for i, text in texts:
        words = [w.translate(str.maketrans("ABCDEFGH", "abcdefgh")).replace("Two", "two") for w in (text or "").split()]
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    expected = groups(sets, links)
    rows = minhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), expected[i], expected[i] == i) for i in sets
    }


def test_near_duplicates_of_nothing(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_low_bits_estimate_similarity(spark):
    random = np.random.default_rng(5)
    shared, a, b = (random.integers(0, 2**64, n, np.uint64) for n in (3000, 500, 500))
    rows = [[minhash.signature(np.union1d(shared, x))[1].tolist() for x in (a, b)]]
    estimate = spark.createDataFrame(rows, "a array<bigint>, b array<bigint>").select(minhash.estimated_similarity("a", "b")).first()[0]
    assert abs(estimate - 0.75) < minhash.MARGIN


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {tuple(r) for r in found} == {(i, 1) for i in range(1, 41)} | {(i, 100) for i in range(100, 160)}


def test_vectors_equal_brute_force(spark):
    random = np.random.default_rng(9)
    rows = []
    for label in (1, 2):
        centres = random.normal(size=(6, 16))
        for i in range(60):
            rows.append((label * 1000 + i, (centres[i % 6] + random.normal(size=16) * 0.12).astype(np.float32).tolist(), label))
    rows += [(5000 + i, rows[0][1], 1) for i in range(5)]  # copies
    rows += [(1, None, 1), (2, [0.0] * 16, 1), (3, [float("nan")] * 16, 1), (4, [None, 1.0], 1), (5, rows[0][1], None), (6, [1.0, 2.0], 1), (7, [], 1)]
    linked = {i: (np.array(v, float), label) for i, v, label in rows if i >= 1000}
    cosine = lambda a, b: a @ b / (np.linalg.norm(a) * np.linalg.norm(b))
    links = [(a, b) for a in linked for b in linked if a < b and linked[a][1] == linked[b][1] and cosine(linked[a][0], linked[b][0]) >= 0.98]
    assert len(links) > 50
    expected = groups([r[0] for r in rows], links)
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    for tile in (16, 2048):  # many tiles for each label, and one
        found = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.link_embeddings(vectors, tile=tile).collect()}
        assert found == {i: (sum(i in pair for pair in links), expected[i]) for i in expected}


def test_quantised_products_never_miss_a_pair():
    random = np.random.default_rng(1)
    a = random.normal(size=(300, 40))
    b = a + random.normal(size=a.shape) * 0.2
    a, b = (x / np.linalg.norm(x, axis=1)[:, None] for x in (a, b))
    possible = embeddings.possible_pairs(a, b, 0.98)
    assert possible[a @ b.T >= 0.98].all() and possible.mean() < 0.01


def without_repeats(texts):
    """(n_removed, digest) of each text, one 50-byte string at a time."""
    seen, result = set(), {}
    for i, text in sorted(texts, key=lambda r: r[0]):
        data = (text or "").encode()
        strings = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, s in enumerate(strings) if s in seen for j in range(50)}
        seen.update(strings)
        result[i] = (len(gone), hashlib.sha256(bytes(c for k, c in enumerate(data) if k not in gone)).hexdigest())
    return result


def test_repeated_passages_equal_brute_force(spark):
    random = np.random.default_rng(4)
    passage = sentence(random, 15)
    rows = [(i, f"{sentence(random, i % 7)}{passage[i % 5:]}{sentence(random, 9)}") for i in range(60)]
    rows += [(100, rows[0][1]), (101, "é" * 60), (102, "xé" + "é" * 70), (103, "!" * 300), (104, "!" * 49), (105, "!" * 50), (106, None), (107, "")]
    rows += [(108, rows[1][1][:70] + rows[2][1][10:90])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], DOCS)
    for sort_bytes in (substrings.SORT_BYTES, 2000, 1):  # anchors sorted whole, some of them spread, and all
        found = {
            r.doc_id: (sum(e - b for b, e in r.removed), hashlib.sha256(bytes(r.kept)).hexdigest())
            for r in substrings.remove_repeats(docs, sort_bytes).collect()
        }
        assert found == without_repeats(rows)
    assert substrings.remove_repeats(docs.limit(0)).count() == 0


def test_documents_are_compared_by_short_keys():
    random = np.random.default_rng(8)
    _, keys, _, _ = substrings.anchors([random.bytes(200_000)])
    short = substrings.short_keys(keys)
    assert not (short & 0xFFFFFF).any()
    assert len(np.unique(short)) == len(np.unique(keys)) > 5000


def test_deep_shallow_sort_groups_equal_strings():
    random = np.random.default_rng(8)
    words = random.integers(0, 2, (20_000, substrings.DEEP)).astype(np.uint64)
    order, new = substrings.quicksort_groups(words, np.arange(len(words)))
    shallow = words[order, : substrings.SHALLOW].tolist()
    assert shallow == sorted(shallow)
    label = substrings.trie_groups(words, order, np.cumsum(new))
    pairs = {(tuple(words[i]), n) for i, n in zip(order, label)}
    assert len(pairs) == len({w for w, _ in pairs}) == len({n for _, n in pairs})
