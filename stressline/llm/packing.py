"""Packing tokenised documents into training sequences of a fixed length.

Sum-of-squares packing: each piece goes where the squares of the numbers of open sequences per
remaining gap add up to least. That keeps the gaps varied, so later pieces find a close fit.
"""

from __future__ import annotations

import ctypes
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from stressline.llm.text_rows import text_groups
from stressline.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
# Bytes of text tokenised at once; a new word takes some hundred bytes of memory meanwhile.
TOKENISED_BYTES = 1_000_000



class WordTokens:
    """Token ids of texts, with each distinct word tokenised once.

    For tokenizers that lower-case text, split it at blanks and at the edges of runs of letters, and mark
    the last token of a word. The ids of a text are then those of its words in turn. ``most_words`` bounds
    the memory: beyond it, the words are forgotten and learned anew.
    """

    def __init__(self, tokenizer_json: str, most_words: int = 700_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        settings = json.loads(tokenizer_json)
        mark = settings["model"]["end_of_word_suffix"]
        if not mark:
            raise ValueError("the tokenizer doesn't mark the ends of words")
        # For words of lower-case letters, most of the tokenizer's own preparation changes nothing.
        byte_level = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
        steps = {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, byte_level]}
        self.letters = Tokenizer.from_str(json.dumps(settings | {"normalizer": None, "pre_tokenizer": steps, "added_tokens": []}))
        vocabulary = self.letters.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(mark)]] = True
        self.most_words = most_words
        self.known: dict[bytes, bytes] = {}  # each word's ids, as they are stored
        self.stops = {c: np.array(self.tokenizer.encode(c, add_special_tokens=False).ids, "<u4").tobytes() for c in ".,"}


    @staticmethod
    def split(data: bytes) -> list[bytes]:
        """The text's words, in lower case where that can't change a token: not beside combining marks, nor
        in the names of special tokens."""
        return (data.lower() if data.isascii() and b"<|" not in data else data).split()

    def learn(self, words: set[bytes]) -> None:
        """Adds the ids of new words. Latin letters, with a full stop or comma at most, take the short way."""
        plain, others = [], []
        for word in words:
            text = word.decode().lower()
            stop = self.stops.get(text[-1], b"")
            letters = text[:-1] if stop else text
            if letters.isalpha() and max(letters) < "\u0250":
                plain.append((word, letters.encode(), stop))
            else:
                others.append(word)
        if fresh := list({letters for _, letters, _ in plain}.difference(self.known)):
            joined = b" ".join(fresh).decode()
            ids = np.array(self.letters.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
            self._add(fresh, ids, np.flatnonzero(self.ends_word[ids]) + 1)
        self.known.update([(word, self.known[letters] + stop) for word, letters, stop in plain])
        if others:
            found = [e.ids for e in self.tokenizer.encode_batch_fast([w.decode() for w in others], add_special_tokens=False)]
            self._add(others, np.array([i for ids in found for i in ids], np.uint32), np.cumsum([len(ids) for ids in found]))

    def _add(self, words: list[bytes], ids: np.ndarray, ends: np.ndarray) -> None:
        """Notes each word's ids, which end at ``ends``."""
        data, cuts = ids.astype("<u4").tobytes(), (4 * ends).tolist()
        self.known.update(zip(words, [data[a:b] for a, b in zip([0, *cuts], cuts)]))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Each text's ids and the end-of-document id, as little-endian unsigned 32-bit integers."""
        if len(self.known) > self.most_words:
            self.known.clear()
        split = [self.split(t) for t in texts]
        if new := set().union(*split).difference(self.known):
            self.learn(new)
        return [b"".join([*map(self.known.__getitem__, words), END_OF_DOCUMENT.to_bytes(4, "little")]) for words in split]


PIECE = "piece int, start bigint, length bigint, token_ids binary"


@lru_cache(maxsize=1)
def word_tokens(tokenizer_json: str) -> WordTokens:
    """The Python worker's tokenizer, whose words are kept from task to task."""
    return WordTokens(tokenizer_json)


def forget_words() -> None:
    """Frees the Python worker's tokenizer and returns its memory to the system.

    By itself, the C library keeps most of what many small objects took, for as long as the worker lives.
    """
    if word_tokens.cache_info().currsize:
        word_tokens.cache_clear()
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
            trim(0)


def tokenize(docs: DataFrame, tokenizer_json: str, key: str = "doc_id", text: str = "text", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens: (key, piece, start, length, token_ids).

    A document is its text's tokens and one end-of-document id; NULL and empty texts have only that
    id. Only longer documents are cut, into full pieces and a last one. ``token_ids`` holds
    little-endian unsigned 32-bit ids.
    """
    docs = docs.select(key, text)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer_json)
        for batch in batches:
            for first, texts in text_groups(batch.column(1), TOKENISED_BYTES):
                cut = [
                    (first + i, piece, piece * capacity, ids[at : at + 4 * capacity])
                    for i, ids in enumerate(tokens.encode(texts))
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity))
                ]
                row, piece, start, ids = map(list, zip(*cut))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                        pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()),
                    ],
                    [key, "piece", "start", "length", "token_ids"],
                )

    return docs.mapInArrow(pieces, f"`{key}` {docs.schema[key].dataType.simpleString()}, {PIECE}")


class OpenSequences:
    """Sequences with room left, by gap, and the sum-of-squares choice among them."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.counts = np.zeros(capacity + 1, np.int64)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset) of a piece.

        Moving a sequence from gap g to g - length changes the sum of squares by
        2 * (counts[g - length] - counts[g] + 1); a sequence that becomes full leaves the sum. A new
        sequence is opened only when no open one has room. Ties go to the smallest gap.
        """
        gaps = self.counts[length:]
        after = self.counts[: len(gaps)]
        change = np.where(gaps > 0, after - gaps + 1.0, np.inf)
        change[0] = -gaps[0] + 0.5 if gaps[0] else np.inf
        gap = length + int(np.argmin(change))
        if gaps[gap - length]:
            sequence = self.open[gap].pop()
            self.counts[gap] -= 1
        else:
            sequence, gap = self.next_id, self.capacity
            self.next_id += 1
        left = gap - length
        if left:
            self.open[left].append(sequence)
            self.counts[left] += 1
        return sequence, self.capacity - gap


def pack(pieces: DataFrame, key: str = "doc_id", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: the place of each piece in a sequence.

    Pieces are dealt evenly over the shuffle partitions, longest first within each, and every
    partition packs its own sequences as rows stream by; it holds only ids of open sequences, so
    memory doesn't grow with the pieces' tokens. A partition may leave a few sequences part-filled.
    """
    schema = f"`{key}` {pieces.schema[key].dataType.simpleString()}, {PIECE}, sequence_id bigint, offset bigint"

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()  # all texts are tokenised by now, and the worker lives on
        sequences = OpenSequences(capacity, TaskContext.get().partitionId() << 40)
        for batch in batches:
            places = [sequences.place(n) for n in batch.column("length").to_pylist()]
            placed = np.array(places, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(placed[:, 0]), pa.array(placed[:, 1])], [*batch.schema.names, "sequence_id", "offset"]
            )

    spark = pieces.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.select(key, "piece", "start", "length", "token_ids")
    return (
        pieces.repartition(partitions, key, "piece")
        .sortWithinPartitions(pieces["length"].desc(), key, "piece")
        .mapInArrow(packed, schema)
    )


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file's text; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces, their token checksums and their places in the training sequences."""
    docs = read_table(spark, tables_dir, "documents")
    return pack(tokenize(docs, read_tokenizer())).selectExpr(
        "doc_id", "piece", "start", "length", "crc32(token_ids) as ids_crc32", "sequence_id", "offset"
    )
