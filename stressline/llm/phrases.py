"""Finding benchmark passages in training text with positional inverted indexes.

The index is a stored table with the sorted positions of every word of the training text. A passage is
looked up from its rarest word: that list, shifted by the word's place in the passage, gives the possible
starts, which the shifted lists of the other words then cut down. Another benchmark is searched for in the
same table, without reading the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stressline.llm.storage import stored
from stressline.llm.text_rows import text_groups
from stressline.sources.tables import read_table

WINDOW = 13
# Words that a near match may be away from their place in the passage.
SLOP = 2
# Benchmark text searched for in one pass over the index; more text takes more passes.
PASS_BYTES = 16_000_000
# Segments of the index in one file, which a task may hold in memory all at once.
FILE_SEGMENTS = 8
# Windows looked up at once in a segment, and the possible starts followed at once. Both bound a task's memory: a large
# benchmark of common words has many possible starts for each of its windows.
WINDOWS_AT_ONCE = 50_000
STARTS_AT_ONCE = 500_000

# Words are runs of 0-9, a-z and non-ASCII characters, after A-Z are lower-cased.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class Passages:
    """Distinct windows of benchmark items as rows of term numbers, and the items that hold each."""

    def __init__(self, items: list[tuple[object, str | None]], width: int = WINDOW):
        terms: dict[bytes, int] = {}
        self.ids = []
        windows: dict[tuple[int, ...], set[int]] = {}
        for item_id, text in items:
            found = [terms.setdefault(w, len(terms)) for w in words((text or "").encode())]
            for i in range(max(1, len(found) - width + 1) if found else 0):
                windows.setdefault(tuple(found[i : i + width]), set()).add(len(self.ids))
            self.ids.append(item_id)
        self.words = pa.array(terms, pa.binary())  # a term's number is its place
        self.lengths = np.array([len(w) for w in windows], np.int64)
        self.windows = np.array([w + (-1,) * (width - len(w)) for w in windows], np.int64).reshape(-1, width)
        holders = list(windows.values())
        self.holders = np.array([i for h in holders for i in sorted(h)], np.int64)
        self.holder_counts = np.array([len(h) for h in holders], np.int64)


class PositionIndex:
    """The positions of each term in a segment of documents, one list after the other."""

    def __init__(self, terms: np.ndarray, positions: np.ndarray, size: int, n_terms: int):
        """``positions`` below ``size``, ascending for each term, and the term found at each."""
        self.size = size
        order = np.argsort(terms, kind="stable")
        self.positions = positions[order]
        self.keys = terms[order] * size + self.positions
        self.counts = np.bincount(terms, minlength=n_terms)
        self.firsts = np.cumsum(self.counts) - self.counts

    def nearest(self, terms: np.ndarray, wanted: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
        """Whether each term occurs within ``slop`` of the wanted position, and whether right there."""
        base = terms * self.size
        low = np.searchsorted(self.keys, base + np.maximum(wanted - slop, 0))
        high = np.searchsorted(self.keys, base + np.minimum(wanted + slop, self.size - 1), "right")
        exact = np.searchsorted(self.keys, base + wanted)
        there = self.keys[np.minimum(exact, len(self.keys) - 1)] == base + wanted
        return high > low, there

    def find(self, passages: Passages, slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(window, start, exact) of every near match, exact ones included."""
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool))]
        for first in range(0, len(passages.windows), WINDOWS_AT_ONCE):
            windows = passages.windows[first : first + WINDOWS_AT_ONCE]
            counts = np.where(windows >= 0, self.counts[windows], np.iinfo(np.int64).max)
            rarest = counts.min(axis=1)
            rows = np.flatnonzero(rarest)
            runs = np.cumsum(rarest[rows]) // STARTS_AT_ONCE
            for some in np.split(rows, np.flatnonzero(np.diff(runs)) + 1):
                window, start, exact = self._find(windows[some], np.argsort(counts[some], axis=1, kind="stable"), slop)
                found.append((first + some[window], start, exact))
        return tuple(np.concatenate(column) for column in zip(*found))

    def _find(self, windows: np.ndarray, rarity: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The near matches of some windows, of which ``rarity`` gives the places of the words from the rarest on."""
        rarest = rarity[:, 0]
        terms = windows[np.arange(len(windows)), rarest]
        n = self.counts[terms]
        window = np.repeat(np.arange(len(windows)), n)
        place = np.repeat(self.firsts[terms] - np.cumsum(n) + n, n) + np.arange(n.sum())
        start = self.positions[place] - rarest[window]
        exact = np.ones(len(start), bool)
        window, start, exact = window[start >= 0], start[start >= 0], exact[start >= 0]
        for k in range(1, windows.shape[1]):
            offset = rarity[window, k]
            term = windows[window, offset]
            near, there = self.nearest(term, start + offset, slop)
            past = term < 0  # the window is shorter
            keep = near | past
            window, start, exact = window[keep], start[keep], (exact & (there | past))[keep]
        return window, start, exact


def _postings(texts: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of some texts, how often each occurs, where, and the texts' lengths in words.

    Positions count through all texts, word by word and ascending; each is given as its distance from the one before.
    Words stay in one buffer, cut at its offsets, so none becomes a Python object.
    """
    data = np.frombuffer(b" ".join([b"", *texts, b""]).translate(WORD_BYTES), np.uint8)
    letters = data != 32
    edges = np.flatnonzero(letters[1:] != letters[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[letters])]
    found = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).dictionary_encode()
    numbers = found.indices.to_numpy()
    # Stable sorts of 16-bit numbers take time in proportion to their length.
    order = np.argsort(numbers.astype(np.uint16), kind="stable")
    order = order[np.argsort((numbers >> 16).astype(np.uint16)[order], kind="stable")]
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    lengths = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    terms = found.dictionary.cast(pa.binary())
    return terms, np.bincount(numbers, minlength=len(terms)), np.diff(order, prepend=0), lengths


def index_words(docs: DataFrame) -> DataFrame:
    """The positional inverted index of ``docs`` (doc_id, text), to be stored and searched for any number of benchmarks.

    One row is a segment: the index of a run of about 4 MB of text, with its documents (doc_ids, lengths) and its
    postings (terms, counts, steps), see ``_postings``. A document's words are all in one segment, so segments are built
    and searched apart from each other, without moving postings between tasks. NULL texts have no words.
    """
    key_type = docs.schema["doc_id"].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_groups(batch.column(1)):
                terms, *numbers = _postings(texts)
                ids = batch.column(0).slice(first, len(texts))
                one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
                columns = [one(ids), one(terms), *[one(pa.array(n.astype(np.int32))) for n in numbers]]
                yield pa.RecordBatch.from_arrays(columns, ["doc_ids", "terms", "counts", "steps", "lengths"])

    return docs.select("doc_id", "text").mapInArrow(
        index, f"doc_ids array<{key_type}>, terms array<binary>, counts array<int>, steps array<int>, lengths array<int>"
    )


def _search(
    terms: pa.Array, counts: np.ndarray, steps: np.ndarray, lengths: np.ndarray, passages: Passages, slop: int
) -> list[tuple[int, list[tuple[int, int]], list[int], list[int]]]:
    """Per document of a segment: its word count, the covered runs of words, and the items matched exactly and nearly."""
    result = [(int(n), [], [], []) for n in lengths]
    numbers = pc.fill_null(pc.index_in(terms, passages.words), -1).to_numpy().astype(np.int64)
    if not (numbers >= 0).any():
        return result
    gap = passages.windows.shape[1] + slop  # keeps a match from crossing into the next document
    ends = np.cumsum(lengths)
    begins = ends - lengths + gap * np.arange(1, len(lengths) + 1)
    known = np.repeat(numbers, counts)
    positions = np.cumsum(steps, dtype=np.int64)[known >= 0]
    positions += gap * (np.searchsorted(ends, positions, "right") + 1)
    size = int(ends[-1]) + gap * (len(lengths) + 1) + 1
    index = PositionIndex(known[known >= 0], positions, size, len(passages.words))
    window, start, exact = index.find(passages, slop)
    doc = np.searchsorted(begins, np.maximum(start, begins[0]), "right") - 1
    cover = np.zeros(size, np.int64)
    np.add.at(cover, start[exact], 1)
    np.add.at(cover, start[exact] + passages.lengths[window[exact]], -1)
    edges = np.flatnonzero(np.diff(np.cumsum(cover) > 0, prepend=False))
    for a, b in edges.reshape(-1, 2):
        i = int(np.searchsorted(begins, a, "right")) - 1
        result[i][1].append((int(a - begins[i]), int(b - begins[i])))
    firsts = np.cumsum(passages.holder_counts) - passages.holder_counts
    for column, chosen in ((2, exact), (3, ~exact)):
        pairs = np.unique(np.stack([doc[chosen], window[chosen]]), axis=1)
        for i, w in pairs.T:
            result[i][column].extend(passages.holders[firsts[w] : firsts[w] + passages.holder_counts[w]].tolist())
    return result


def search_index(index: DataFrame, items: DataFrame, width: int = WINDOW, slop: int = SLOP, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """(doc_id, n_words, spans, items, near_items) for each document of an index made by ``index_words``.

    A passage is ``width`` consecutive words of an item (item_id, text), or the whole item if it is
    shorter. ``spans`` are the runs of words, counted from 0, that occurrences of passages cover;
    ``items`` the items with such a passage. ``near_items`` are further items of which a passage occurs
    with every word within ``slop`` of its place. NULL and empty texts have no words and match nothing.
    Rows that share a doc_id are merged: the most words, and the matches of all.

    Items are searched for in blocks of about ``pass_bytes`` of text, the only data sent to all tasks,
    with one pass over the index for each.
    """
    spark = index.sparkSession
    items = items.select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // pass_bytes
    item_type = items.schema["item_id"].dataType.simpleString()
    key_type = index.schema["doc_ids"].dataType.elementType.simpleString()
    arrow_items = pa.list_(items.select("item_id").limit(0).toArrow().schema[0].type)

    def one_pass(number: int) -> DataFrame:
        block = items.where(F.expr(f"pmod(xxhash64(item_id), {passes}) = {number}"))
        sent = spark.sparkContext.broadcast(Passages([tuple(r) for r in block.collect()], width))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            passages = sent.value
            for batch in batches:
                for segment in range(batch.num_rows):
                    doc_ids, terms, *numbers = [column[segment].values for column in batch.columns]
                    found = _search(terms, *[n.to_numpy() for n in numbers], passages, slop)
                    ids = [[[passages.ids[i] for i in sorted(set(r[c]))] for r in found] for c in (2, 3)]
                    yield pa.RecordBatch.from_arrays(
                        [
                            doc_ids,
                            pa.array([r[0] for r in found], pa.int64()),
                            pa.array([[{"start": a, "end": b} for a, b in r[1]] for r in found], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                            pa.array(ids[0], arrow_items), pa.array(ids[1], arrow_items),
                        ],
                        ["doc_id", "n_words", "spans", "items", "near_items"],
                    )

        return index.mapInArrow(
            search,
            f"doc_id {key_type}, n_words bigint, spans array<struct<start:bigint,end:bigint>>, items array<{item_type}>, near_items array<{item_type}>",
        )

    found = one_pass(0)
    for number in range(1, passes):
        found = found.unionByName(one_pass(number))
    joined = lambda column: F.flatten(F.collect_list(column))
    return found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.array_sort(joined("spans")).alias("spans"),
        F.array_distinct(joined("items")).alias("items"), F.array_distinct(joined("near_items")).alias("near_items"),
    ).withColumn("near_items", F.array_except("near_items", "items"))


def find_passages(docs: DataFrame, items: DataFrame, **options: int) -> DataFrame:
    """Indexes ``docs`` (doc_id, text), stores the index and searches it for the passages of ``items``, see ``search_index``."""
    return search_index(stored(index_words(docs), FILE_SEGMENTS), items, **options)


def with_contamination(found: DataFrame, share: int = 20) -> DataFrame:
    """Adds ``n_hit``, the words inside passages, and ``contaminated``: at least one word in ``share`` is hit."""
    n_hit = F.expr(
        "aggregate(spans, named_struct('n', 0L, 'end', 0L),"
        " (a, s) -> named_struct('n', a.n + greatest(0L, s.end - greatest(s.start, a.end)), 'end', greatest(a.end, s.end)),"
        " a -> a.n)"
    )
    return found.withColumn("n_hit", n_hit).withColumn("contaminated", (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words")))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark passages, and which items they come from."""
    docs, items = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    return with_contamination(find_passages(docs, items)).selectExpr(
        "doc_id", "n_words", "n_hit", "cast(size(items) as bigint) as n_items",
        "sha2(array_join(array_sort(transform(items, i -> cast(i as string))), ','), 256) as items_sha256",
        "contaminated", "cast(size(near_items) as bigint) as n_near_items",
    )
