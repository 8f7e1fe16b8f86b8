"""Removing passages that an earlier document already holds, by sorting suffixes.

Only passages that can repeat are sorted. Every 50-byte string is filed under its anchor, the 16-byte
piece of it with the smallest hash, so equal strings share an anchor wherever they stand. Anchors that
occur in one document only are dropped; around the others, the suffixes of the surrounding text are
sorted, which brings equal strings together.

The sort is deep-shallow: multikey quicksort on the first bytes, taken eight at a time, then blind tries for
the groups that still agree. A blind trie looks only at the place where strings branch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stressline.llm.text_rows import text_groups
from stressline.sources.tables import read_table

LENGTH = 50
PIECE = 16
# 8-byte words that quicksort compares, and all words of a suffix; the last one is padded.
SHALLOW, DEEP = 3, -(-LENGTH // 8)
SMALL = 4096
# Bytes of passages sorted at once. An anchor with more has its strings spread over all tasks.
SORT_BYTES = 8_000_000


def anchors(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each run of 50-byte strings with the same anchor: the text's number, the anchor's key, the first
    string's start in the text, and the length of text that the run's strings cover."""
    data = b"".join(texts) + bytes(LENGTH + 16)
    n = len(data) - LENGTH - 16
    lengths = np.array([len(t) for t in texts])
    ends = np.cumsum(lengths)
    words = np.ndarray(n + LENGTH, "<u8", data, strides=(1,))
    keys = (words[: n + LENGTH - 8] * np.uint64(0x9E3779B97F4A7C15)) ^ (words[8:] * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(7))
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(29))) & ~np.uint64(63)
    # The smallest key among a string's pieces; the low 6 bits carry its place, so the leftmost wins a tie.
    least, span, pieces = keys, 1, LENGTH - PIECE + 1
    while span < pieces:
        step = min(span, pieces - span)
        least = np.minimum(least[:-step], least[step:] + np.uint64(step))
        span += step
    text = np.repeat(np.arange(len(texts)), lengths)
    start = np.arange(n)
    whole = start + LENGTH <= ends[text]
    text, start, least = text[whole], start[whole], least[:n][whole]
    place = start + (least & np.uint64(63)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1) | np.diff(text, prepend=-1))
    strings = np.diff(first, append=len(place))
    begins = (ends - lengths)[text[first]]
    return text[first], (least[first] & ~np.uint64(63)).view(np.int64), start[first] - begins, strings + LENGTH - 1


def short_keys(keys: np.ndarray) -> np.ndarray:
    """40 bits of each anchor's key, which are enough to tell whether other documents have it.

    Keys are the smallest of many, so their first bits tell least and are left out. The other bits are zeros, which cost
    next to nothing in a compressed exchange. Anchors that agree by chance are told apart by their passages.
    """
    return keys << 5 & -(1 << 24)


def quicksort_groups(words: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows in the order of their first ``SHALLOW`` words, and whether each begins a group that differs from
    the one before: three-way partitioning around a pivot, going on to the next word only among equals."""
    parts, begins, stack = [], [], [(order, 0)]
    while stack:
        rows, depth = stack.pop()
        if len(rows) <= SMALL or depth == SHALLOW:
            left = words[rows, depth:SHALLOW]
            new = np.zeros(len(rows), bool)
            new[:1] = True
            if left.shape[1] and len(rows) > 1:
                by = np.lexsort(left.T[::-1])
                rows, left = rows[by], left[by]
                new[1:] = (left[1:] != left[:-1]).any(axis=1)
            parts.append(rows)
            begins.append(new)
            continue
        column = words[rows, depth]
        pivot = np.partition(column[:: max(1, len(column) // 99)], 40)[40]
        equal, less = column == pivot, column < pivot
        stack += [(part, at) for part, at in ((rows[~less & ~equal], depth), (rows[equal], depth + 1), (rows[less], depth)) if len(part)]
    return np.concatenate(parts), np.concatenate(begins)


def trie_groups(words: np.ndarray, order: np.ndarray, group: np.ndarray) -> np.ndarray:
    """A number for each row of ``order`` that rows share exactly if they are equal.

    All groups' blind tries grow side by side. In each round a group's first row is its stem; the others
    leave the stem at their first different word, and those that leave at the same place with the same word
    form a branch, which is a group of the next round. Rows that never leave equal the stem.
    """
    label = np.empty(len(order), np.int64)
    at, next_label = np.arange(len(order)), 0
    while len(at):
        head = np.flatnonzero(np.diff(group, prepend=-1))
        number = np.cumsum(np.diff(group, prepend=-1) != 0) - 1
        differ = words[order[at], SHALLOW:] != words[order[at[head]], SHALLOW:][number]
        leaves = differ.any(axis=1)
        label[at[~leaves]] = next_label + number[~leaves]
        next_label += len(head)
        at, number, differ = at[leaves], number[leaves], differ[leaves]
        place = differ.argmax(axis=1)
        branch = words[order[at], SHALLOW + place]
        by = np.lexsort((branch, place, number))
        at, number, place, branch = at[by], number[by], place[by], branch[by]
        new = np.ones(len(at), bool)
        new[1:] = (number[1:] != number[:-1]) | (place[1:] != place[:-1]) | (branch[1:] != branch[:-1])
        group = np.cumsum(new)
    return label


def repeated(passages: list[bytes], docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(passage number, start) of each 50-byte string that also stands in a passage of a smaller document."""
    lengths = np.array([len(p) for p in passages])
    ends = np.cumsum(lengths)
    data = b"".join(passages) + bytes(8)
    counts = lengths - LENGTH + 1
    passage = np.repeat(np.arange(len(passages)), counts)
    start = np.arange(len(passage)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (ends - lengths)[passage] + start
    every = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    words = np.stack([every[at + 8 * k] for k in range(DEEP - 1)] + [every[at + LENGTH - 8]], axis=1).astype(np.uint64)
    order, new = quicksort_groups(words, np.arange(len(at)))
    label = trie_groups(words, order, np.cumsum(new))
    owner = docs[passage[order]]
    first = np.full(label.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, label, owner)
    found = order[first[label] < owner]
    return passage[found], start[found]


def _sorted_passages(keys: np.ndarray, docs: np.ndarray, starts: np.ndarray, passages: list[bytes]) -> pa.RecordBatch:
    """The repeated runs of text (doc_id, begin, end) among passages of whole anchors.

    Equal passages of an anchor are sorted once, for their smallest document; the others are repeated from end
    to end.
    """
    by = np.lexsort((docs, keys))
    least: dict[tuple[int, bytes], int] = {}
    own, whole = [], []
    for i in by.tolist():
        first = least.setdefault((int(keys[i]), passages[i]), i)
        (own if docs[first] == docs[i] else whole).append(i)
    rows = [np.array(whole, np.int64)]
    begins = [starts[rows[0]]]
    ends = [begins[0] + np.array([len(passages[i]) for i in whole], np.int64)]
    own = np.array(own, np.int64)
    # Passages that share an anchor with no other one can't repeat in part.
    alone = np.diff(np.flatnonzero(np.diff(keys[own], prepend=keys[own[0]] - 1, append=keys[own[-1]] + 1)))
    own = own[np.repeat(alone, alone) > 1]
    if len(own):
        passage, start = repeated([passages[i] for i in own.tolist()], docs[own])
        by = np.lexsort((start, passage))
        passage, start = passage[by], start[by]
        new = np.ones(len(passage), bool)
        new[1:] = (passage[1:] != passage[:-1]) | (start[1:] != start[:-1] + 1)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(passage)) - 1 if len(first) else first
        rows.append(own[passage[first]])
        begins.append(starts[rows[1]] + start[first])
        ends.append(starts[rows[1]] + start[last] + LENGTH)
    rows, begins, ends = map(np.concatenate, (rows, begins, ends))
    return pa.RecordBatch.from_arrays([pa.array(docs[rows]), pa.array(begins), pa.array(ends)], ["doc_id", "begin", "end"])


def mark_copies(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch, and which of its rows equal a smaller document's in ``columns``.

    Rows come ordered by ``columns`` and doc_id, so that only the row before has to be remembered.
    """
    last, least = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        docs, same = batch["doc_id"].to_numpy(), np.ones(batch.num_rows, bool)
        for column in (batch[c] for c in columns):
            same[1:] &= pc.equal(column[1:], column[:-1]).fill_null(False).to_numpy(zero_copy_only=False)
        same[0] = [batch[c][0].as_py() for c in columns] == last
        head = np.maximum.accumulate(np.where(same, -1, np.arange(len(docs))))
        first = np.where(head < 0, least, docs[head])
        yield batch, same & (docs > first)
        last, least = [batch[c][-1].as_py() for c in columns], first[-1]


def single_strings(passages: pa.Table) -> Iterator[pa.RecordBatch]:
    """(doc_id, begin, end, string) of every 50-byte string of the passages."""
    for i in range(0, passages.num_rows, 2000):
        part = passages.slice(i, 2000)
        texts = part["passage"].to_pylist()
        lengths = np.array([len(t) for t in texts])
        counts = lengths - LENGTH + 1
        row = np.repeat(np.arange(len(texts)), counts)
        within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        data = np.frombuffer(b"".join(texts), np.uint8)
        strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[(np.cumsum(lengths) - lengths)[row] + within]
        offsets = np.arange(len(row) + 1, dtype=np.int32) * LENGTH
        begin = part["start"].to_numpy()[row] + within
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(part["doc_id"].to_numpy()[row]), pa.array(begin), pa.array(begin + LENGTH),
                pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(offsets), pa.py_buffer(strings.tobytes())]),
            ],
            ["doc_id", "begin", "end", "string"],
        )


def remove_repeats(docs: DataFrame, sort_bytes: int = SORT_BYTES) -> DataFrame:
    """(doc_id, text, removed, kept) for each document (doc_id, text).

    ``removed`` holds the maximal runs (begin, end) of UTF-8 bytes that are covered by 50-byte strings which also
    stand in a document with a smaller doc_id; ``kept`` is the rest, as bytes. All strings are judged on the whole
    texts as given. NULL and empty texts, and texts under 50 bytes, lose nothing. Rows that share a doc_id are
    never repeats of each other.

    A text that equals an earlier one is repeated from end to end and takes no part in the sort. Texts are moved
    once, by doc_id, and serve both the passages and the final cut.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_groups(batch.column(1)):
                if any(len(t) >= LENGTH for t in texts):
                    text, key, _, _ = anchors(texts)
                    key = short_keys(key)
                    by = np.lexsort((key, text))
                    text, key = text[by], key[by]
                    new = (np.diff(text, prepend=-1) != 0) | (key != np.roll(key, 1))
                    yield pa.RecordBatch.from_arrays([pa.array(key[new]), batch.column(0).take(pa.array(first + text[new]))], ["key", "doc_id"])

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_groups(batch.column(1)):
                keys = batch.column(2).slice(first, len(texts))
                if keys.null_count == len(keys):
                    continue
                # The texts' anchors are found again, which costs less than moving their places.
                texts = [t if k else b"" for t, k in zip(texts, keys.is_valid().to_pylist())]
                doc, key, start, length = anchors(texts)
                ends = np.searchsorted(doc, np.arange(len(texts) + 1))
                shared, high = np.zeros(len(doc), bool), (short_keys(key) >> 32).astype(np.int32)
                for i in np.flatnonzero(np.diff(ends)):
                    shared[ends[i] : ends[i + 1]] = np.isin(high[ends[i] : ends[i + 1]], keys[i].values.to_numpy())
                # By anchor, equal passages lie side by side and shrink when the exchange compresses them.
                by = np.flatnonzero(shared)
                by = by[np.argsort(key[by], kind="stable")]
                doc, key, start, length = doc[by], key[by], start[by], length[by]
                passages = [texts[d][s : s + n] for d, s, n in zip(doc.tolist(), start.tolist(), length.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), batch.column(0).take(pa.array(first + doc)), pa.array(start), pa.array(passages, pa.binary())],
                    ["key", "doc_id", "start", "passage"],
                )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Repeated runs, without ``string``; and the strings of anchors with too many different passages."""
        waiting: list[pa.RecordBatch] = []
        spread = None  # the anchor whose strings are being handed on

        def runs(docs: pa.Array, begins: pa.Array, ends: pa.Array) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([docs, begins, ends, pa.nulls(len(docs), pa.binary())], ["doc_id", "begin", "end", "string"])

        def sort(ready: pa.Table) -> pa.RecordBatch:
            return runs(*_sorted_passages(*(ready[c].to_numpy() for c in ("key", "doc_id", "start")), ready["passage"].to_pylist()).columns)

        for batch, copy in mark_copies(batches, ["key", "passage"]):
            copies, batch = batch.filter(pa.array(copy)), batch.filter(pa.array(~copy))
            if copies.num_rows:
                yield runs(copies["doc_id"], copies["start"], pc.add(copies["start"], pc.binary_length(copies["passage"]).cast(pa.int64())))
            if spread is not None:
                more = int(np.searchsorted(batch["key"].to_numpy(), spread, "right"))
                yield from single_strings(pa.Table.from_batches([batch.slice(0, more)]))
                batch = batch.slice(more)
            if not batch.num_rows:
                continue
            spread = None
            waiting.append(batch)
            if sum(b.nbytes for b in waiting) >= sort_bytes:
                table = pa.Table.from_batches(waiting)
                keys = table["key"].to_numpy()
                done = int(np.searchsorted(keys, keys[-1]))  # the last anchor may go on
                if done:
                    yield sort(table.slice(0, done))
                table = table.slice(done)
                waiting = table.to_batches()
                if table.nbytes >= sort_bytes:
                    yield from single_strings(table)
                    waiting, spread = [], keys[-1]
        if waiting:
            yield sort(pa.Table.from_batches(waiting))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, copy in mark_copies(batches, ["string"]):
            run = batch["string"].is_null().to_numpy(zero_copy_only=False)
            yield batch.select(["doc_id", "begin", "end"]).filter(pa.array(copy | run))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_groups(batch.column(1)):
                removed, kept = [], []
                for text, runs in zip(texts, batch.column(2).slice(first, len(texts)).to_pylist()):
                    merged: list[list[int]] = []
                    for run in runs or []:
                        if merged and run["begin"] <= merged[-1][1]:
                            merged[-1][1] = max(merged[-1][1], run["end"])
                        else:
                            merged.append([run["begin"], run["end"]])
                    at = [0, *(i for run in merged for i in run), len(text)]
                    removed.append([{"begin": a, "end": b} for a, b in merged])
                    kept.append(b"".join(text[a:b] for a, b in zip(at[::2], at[1::2])))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(texts)), batch.column(1).slice(first, len(texts)),
                        pa.array(removed, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary()),
                    ],
                    ["doc_id", "text", "removed", "kept"],
                )

    # Each use of the texts is the left side of a join, so that Spark moves them once for all.
    placed = docs.repartition(partitions, "doc_id")
    texts = docs.where(F.octet_length("text") >= LENGTH).select("doc_id", F.sha2("text", 256).alias("digest"), F.octet_length("text").alias("end"))
    firsts = texts.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = texts.join(firsts, "digest").where("doc_id > first").select("doc_id", F.lit(0).cast("bigint").alias("begin"), F.col("end").cast("bigint"))
    # An anti-join would be pushed below the exchange of the texts, which then moved them a second time.
    repeats = copies.select("doc_id", F.lit(True).alias("copy")).distinct()
    found = placed.join(repeats, "doc_id", "left").where("copy is null").select("doc_id", "text").mapInArrow(filed, "key bigint, doc_id bigint")
    same = Window.partitionBy("key")
    shared = found.withColumns({"least": F.min("doc_id").over(same), "most": F.max("doc_id").over(same)}).where("least < most")
    # Half a key finds an anchor in its own text; one picked by chance shares no passage and is left alone.
    keys = shared.select("doc_id", F.shiftright("key", 32).cast("int").alias("key")).repartition(partitions, "doc_id").groupBy("doc_id").agg(F.collect_list("key").alias("keys"))
    runs = (
        placed.join(keys, "doc_id", "left").select("doc_id", "text", "keys")
        .mapInArrow(cut_out, "key bigint, doc_id bigint, start bigint, passage binary")
        .repartition(partitions, "key").sortWithinPartitions("key", "passage", "doc_id")
        .mapInArrow(compared, "doc_id bigint, begin bigint, end bigint, string binary")
        .repartition(partitions, F.when(F.col("string").isNull(), F.col("doc_id")).otherwise(F.xxhash64("string")))
        .sortWithinPartitions("string", "doc_id")
        .mapInArrow(judged, "doc_id bigint, begin bigint, end bigint")
        .unionByName(copies)
        .groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("begin", "end"))).alias("runs"))
    )
    return placed.join(runs, "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(
        cut, "doc_id bigint, text string, removed array<struct<begin:bigint,end:bigint>>, kept binary"
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of what is left."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).selectExpr(
        "doc_id", "cast(coalesce(octet_length(text), 0) as bigint) as n_bytes",
        "aggregate(removed, 0L, (n, r) -> n + r.end - r.begin) as n_removed",
        "cast(size(removed) as bigint) as n_spans", "sha2(kept, 256) as kept_sha256",
    )
