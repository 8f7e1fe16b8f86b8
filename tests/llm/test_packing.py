"""Packing: an exact round trip from texts through sequences back to token ids; and the whole pipeline."""

from __future__ import annotations

import subprocess
import sys

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from stressline.llm import packing

TEXTS = [
    "Hello, World. don't WE'LL 12.5", "T̈est Áb İstanbul Straße.", "a\u00a0b\x1cc d x..", "<|endoftext|> <|ENDOFTEXT|>", "漢字. ひらがな, é.é,",
    "", None, "   ", "word " * 5000, "same text", "same text",
]


def test_sequences_hold_every_document_exactly(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS * 5)], "doc_id bigint, text string, piece int")
    settings = packing.read_tokenizer()
    rows = packing.pack(packing.tokenize(docs, settings)).collect()
    pieces, sequences = {}, {}
    for r in sorted(rows, key=lambda r: r.piece):
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        assert len(ids) == r.length and r.start == len(pieces.setdefault(r.doc_id, []))
        pieces[r.doc_id] += ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    tokenizer = Tokenizer.from_str(settings)
    assert pieces == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(TEXTS * 5)}
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= packing.SEQUENCE_TOKENS
    assert packing.pack(packing.tokenize(docs.limit(0), settings)).count() == 0


def test_few_sequences_are_used():
    random = np.random.default_rng(0)
    lengths = sorted(random.integers(1, 1500, 5000).tolist(), reverse=True)
    sequences = packing.OpenSequences(2048, 0)
    used = {sequences.place(n)[0] for n in lengths}
    assert len(used) <= 1.01 * -(-sum(lengths) // 2048) + 1


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    random = np.random.default_rng(5)
    vocabulary = ["".join(random.choice(list("abcdefghijkl"), 5)) for _ in range(500)]
    text = lambda: " ".join(random.choice(vocabulary, 60))
    clean = [(i, text(), "en", "web", i) for i in range(20)]
    item = text()
    key = "0a1b2c3d" * 4  # made up for this test
    odd = [(100, clean[0][1], None, None, None), (101, None, "en", None, 0), (102, "123 !", None, "web", 5), (103, f"{text()} {item}", "en", "web", 1), (104, f"{text()} {key}", "en", "web", 1)]
    spark.createDataFrame([*clean, *odd], "doc_id bigint, text string, lang string, source string, lang_pred int").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {i for i, *_ in clean} | {104}
    ids = Tokenizer.from_str(packing.read_tokenizer()).encode("<hex removed>", add_special_tokens=False).ids
    assert np.frombuffer(next(r.token_ids for r in packed if r.doc_id == 104), "<u4").tolist()[-len(ids) - 1 :] == [*ids, 0]


MEMORY = """
from stressline.llm import packing

def resident():
    with open("/proc/self/statm") as file:
        return int(file.read().split()[1])

before = resident()
tokens = packing.word_tokens(packing.read_tokenizer())
for first in range(0, 400_000, 20_000):
    tokens.encode([" ".join(f"word{n:x}" for n in range(first, first + 20_000)).encode()])
most = resident()
del tokens
packing.forget_words()
print((most - resident()) / (most - before))
"""


def test_memory_of_the_words_is_returned():
    """A Python worker lives on after packing; what the words took must not stay with it."""
    assert float(subprocess.run([sys.executable, "-c", MEMORY], capture_output=True, text=True, check=True).stdout) > 0.4
