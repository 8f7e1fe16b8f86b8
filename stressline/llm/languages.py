"""Language identification with a linear-chain conditional random field.

Every word gets a language label. Its features are the character n-grams of the word with its edges
marked, so prefixes and suffixes are features of their own, and the word itself as a lexicon entry.
Learned transitions tie neighbouring words together, so in code-switched text a word that several
languages share takes the language of the passage it stands in. Forward-backward gives each word's
label probabilities; a document's language is the one with the largest share of its words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stressline.llm.text_rows import text_groups
from stressline.sources.tables import read_table

UNKNOWN = "und"
# Rows of the weight table that hashed features share.
FEATURES = 1 << 18
# Words labelled as one chain; longer texts are several chains.
CHAIN = 64
# The weights are learned from so many labelled documents of each language, from so much of each text, and for the
# most frequent languages only.
SAMPLE_DOCUMENTS = 400
SAMPLE_CHARACTERS = 50_000
MOST_LANGUAGES = 1000
TRAINING_CHAINS = 12_000
EPOCHS = 3
# Bytes of text labelled at once; a word takes some hundred bytes of memory meanwhile.
LABELLED_BYTES = 1_000_000
# Distinct words whose scores a Python worker remembers.
MOST_WORDS = 400_000

# Words are runs of letters; A-Z are lower-cased and non-ASCII characters count as letters.
ASCII_LETTER = re.compile(rb"[A-Za-z]")
LETTER_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words(text: bytes) -> list[bytes]:
    return text.translate(LETTER_BYTES).split()


def has_letter(text: bytes) -> bool:
    return bool(ASCII_LETTER.search(text)) or any(c.isalpha() for c in text.decode())


def word_features(batch: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all words in one array, and where each word's begin.

    A word has its n-grams of 2 to 4 bytes, edges included, and the whole word.
    """
    data = np.frombuffer(b"\x01" + b"\x01".join(batch) + b"\x01\x01\x01\x01", np.uint8).astype(np.uint64)
    lengths = np.fromiter(map(len, batch), np.int64, len(batch))
    starts = np.cumsum(lengths + 1) - lengths - 1  # of the mark before each word
    hashes, owners = [], []
    rolling = data[:-4].copy()
    owner = np.repeat(np.arange(len(batch)), lengths + 1)
    place = np.arange(len(owner)) - starts[owner]
    for n in (2, 3, 4):
        rolling = rolling * np.uint64(0x100000001B3) + data[n - 1 : len(data) - 5 + n]
        inside = place + n <= lengths[owner] + 2
        hashes.append((rolling[: len(owner)] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(n))[inside])
        owners.append(owner[inside])
    weighted = data[: len(owner)] * (place.astype(np.uint64) * np.uint64(0xD1342543DE82EF95) + np.uint64(0x2545F4914F6CDD1D))
    whole = np.add.reduceat(weighted ^ (weighted >> np.uint64(23)), starts)
    hashes.append(whole * np.uint64(0x9E3779B97F4A7C15))
    owners.append(np.arange(len(batch)))
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    features = (np.concatenate(hashes) >> np.uint64(64 - FEATURES.bit_length() + 1)).astype(np.int64)[order]
    return features, np.searchsorted(owners[order], np.arange(len(batch)))


def forward_backward(emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every word, and expected counts of label pairs, for chains side by side.

    ``emissions`` is (chains, words, labels); words from ``lengths`` on are padding.
    """
    chains, width, labels = emissions.shape
    step = np.exp(transitions)
    local = np.exp(emissions - emissions.max(axis=2, keepdims=True))
    real = np.arange(width) < lengths[:, None]
    ahead = np.empty_like(local)
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, width):
        row = (ahead[:, t - 1] @ step) * local[:, t]
        ahead[:, t] = row / row.sum(axis=1, keepdims=True)
    back = np.ones_like(local)
    pairs = np.zeros((labels, labels))
    for t in range(width - 2, -1, -1):
        later = back[:, t + 1] * local[:, t + 1]
        row = later @ step.T
        joint = ahead[:, t] * row
        weight = np.where(real[:, t + 1], 1 / joint.sum(axis=1), 0.0)
        pairs += (ahead[:, t] * weight[:, None]).T @ later * step
        back[:, t] = np.where(real[:, t + 1, None], row / row.sum(axis=1, keepdims=True), 1.0)
    marginals = ahead * back
    return marginals / marginals.sum(axis=2, keepdims=True) * real[..., None], pairs


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # (FEATURES, languages)
    transitions: np.ndarray

    def emissions(self, batch: list[bytes]) -> np.ndarray:
        features, begins = word_features(batch)
        return np.add.reduceat(self.weights[features], begins, axis=0)


def mixed_chains(texts: dict[str, list[list[bytes]]], chains: int, random: np.random.Generator) -> tuple[list[list[bytes]], np.ndarray]:
    """Code-switched training text: chains of runs of words, each run from a text of one language."""
    names = list(texts)
    batch, labels = [], np.zeros((chains, CHAIN // 2), np.int64)
    for c in range(chains):
        chain: list[bytes] = []
        while len(chain) < CHAIN // 2:
            label = int(random.integers(len(names)))
            text = texts[names[label]][random.integers(len(texts[names[label]]))]
            run = int(random.integers(4, CHAIN // 2))
            at = int(random.integers(max(1, len(text) - run)))
            part = text[at : at + run][: CHAIN // 2 - len(chain)]
            labels[c, len(chain) : len(chain) + len(part)] = label
            chain += part
        batch.append(chain)
    return batch, labels


def fit_languages(samples: list[tuple[str, str]], chains: int = TRAINING_CHAINS, epochs: int = EPOCHS, seed: int = 7) -> LanguageModel:
    """Learns weights and transitions from (language, text) samples by stochastic gradient ascent on the
    likelihood of the labels."""
    texts: dict[str, list[list[bytes]]] = {}
    for language, text in sorted(samples):
        if found := words(text.encode()):
            texts.setdefault(language, []).append(found)
    names = sorted(texts)
    texts = {n: texts[n] for n in names}
    model = LanguageModel(names, np.zeros((FEATURES, len(names)), np.float32), np.zeros((len(names), len(names))))
    if not names:
        return model
    random = np.random.default_rng(seed)
    squares = np.full((FEATURES, len(names)), 1e-3, np.float32)
    transition_squares = np.full_like(model.transitions, 1e-3)
    size, width = 200, CHAIN // 2
    for _ in range(max(1, chains // size) * epochs):
        batch, labels = mixed_chains(texts, size, random)
        features, begins = word_features([w for chain in batch for w in chain])
        scores = np.add.reduceat(model.weights[features], begins, axis=0)
        marginals, pairs = forward_backward(scores.reshape(size, width, -1).astype(float), np.full(size, width), model.transitions)
        error = (np.eye(len(names))[labels] - marginals).reshape(size * width, -1)
        spread = np.repeat(error, np.diff(begins, append=len(features)), axis=0)
        used, at = np.unique(features, return_inverse=True)
        gradient = np.stack([np.bincount(at, spread[:, k]) for k in range(len(names))], axis=1) / size
        gradient -= 1e-4 * model.weights[used]
        squares[used] += gradient**2
        model.weights[used] += 0.1 * gradient / np.sqrt(squares[used])
        seen = np.zeros_like(pairs)
        np.add.at(seen, (labels[:, :-1].ravel(), labels[:, 1:].ravel()), 1)
        gradient = (seen - pairs) / size
        transition_squares += gradient**2
        model.transitions += 0.1 * gradient / np.sqrt(transition_squares)
    return model


class Labeller:
    """Labels texts; the scores of each distinct word are computed once."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.blocks = np.zeros((0, len(self.model.languages)), np.float32)

    def shares(self, texts: list[bytes]) -> np.ndarray:
        """For each text, the share of its words in each language; zeros for a text without words."""
        if not self.model.languages:
            return np.zeros((len(texts), 0))
        if len(self.known) > MOST_WORDS:
            self.forget()
        split = [words(t) for t in texts]
        fresh = set()
        for found in split:
            fresh.update(found)
        fresh.difference_update(self.known)
        if fresh:
            fresh = list(fresh)
            self.known.update(zip(fresh, range(len(self.known), len(self.known) + len(fresh))))
            self.blocks = np.concatenate([self.blocks, self.model.emissions(fresh)])
        counts = np.array([len(found) for found in split])
        result = np.zeros((len(texts), len(self.model.languages)))
        if not counts.sum():
            return result
        at = np.concatenate([np.fromiter(map(self.known.__getitem__, found), np.int64, len(found)) for found in split])
        # Cut each text into chains; a chain's unused places point at its last word.
        chains = -(-counts // CHAIN)
        text = np.repeat(np.arange(len(texts)), chains)
        number = np.arange(len(text)) - np.repeat(np.cumsum(chains) - chains, chains)
        begins = (np.cumsum(counts) - counts)[text] + number * CHAIN
        lengths = np.minimum(counts[text] - number * CHAIN, CHAIN)
        places = begins[:, None] + np.minimum(np.arange(lengths.max()), lengths[:, None] - 1)
        marginals, _ = forward_backward(self.blocks[at[places]].astype(float), lengths, self.model.transitions)
        np.add.at(result, text, marginals.sum(axis=1))
        return result / np.maximum(counts, 1)[:, None]


def drawn(row: str, share: Column) -> Column:
    """Whether a row belongs to a sample of about the given share, by a hash of its id."""
    return F.abs(F.xxhash64(row).cast("double")) < share * float(1 << 63)


def training_rows(docs: DataFrame, per_language: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """About ``per_language`` labelled texts (lang, text) of each of the ``MOST_LANGUAGES`` most frequent languages,
    drawn by ``doc_id`` and cut after ``SAMPLE_CHARACTERS``; the only documents that reach the driver."""
    labelled = docs.where("lang is not null and length(text) > 0")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("labelled")).orderBy(F.desc("labelled"), "lang").limit(MOST_LANGUAGES)
    sample = labelled.select("doc_id", "lang", "text").join(F.broadcast(sizes), "lang").where(drawn("doc_id", per_language / F.col("labelled")))
    return sample.select("lang", F.substring("text", 1, SAMPLE_CHARACTERS).alias("text"))


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the share of the text's words in that language.

    A NULL text and one without a letter get ``und`` and 0, as does every text when no language was
    learned. Whole texts are labelled; rows stay in place and keep their other columns.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    labellers: list[Labeller] = []

    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if not labellers:
            labellers.append(Labeller(sent.value))
        labeller, names = labellers[0], sent.value.languages
        for column in texts:
            found = []
            for _, group in text_groups(column, LABELLED_BYTES):
                for text, shares in zip(group, labeller.shares(group)):
                    if not names or not has_letter(text):
                        found.append((UNKNOWN, 0.0))
                    else:
                        best = int(shares.argmax())
                        found.append((names[best], min(1.0, float(shares[best]))))
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang", "score"]
            )

    # Spark repeats a deterministic function for each filter on its result, in further Python workers.
    label = F.arrow_udf(predict, "lang string, score double").asNondeterministic()
    results = ["lang_pred", "score"]
    kept = [c for c in docs.columns if c not in results]
    return docs.select(*kept, label("text").alias("predicted_language")).select(
        *kept, F.col("predicted_language.lang").alias("lang_pred"), F.col("predicted_language.score").alias("score")
    )


def learn_languages(docs: DataFrame) -> LanguageModel:
    """A model of the languages in ``docs`` (doc_id, lang, text), learned from a bounded sample."""
    return fit_languages([(r["lang"], r["text"]) for r in training_rows(docs).collect()])


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's predicted language; a quarter of the documents is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", F.expr("crc32(cast(doc_id as string)) % 4 = 2"))
    model = learn_languages(docs.where(~F.col("held_out")))
    return label_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")
