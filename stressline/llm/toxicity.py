"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Most text was never reviewed, and a text without a toxic mark may still be toxic. So the classifier
treats no text as clean: it learns from confirmed toxic texts and from unlabelled ones by the
non-negative risk estimator, which subtracts the toxic share that the class prior says the unlabelled
texts hold, and never lets the remaining risk fall below zero.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stressline.llm.text_rows import text_groups
from stressline.sources.tables import read_table

# Texts that the classifier is fitted on: the most confirmed toxic ones, and the most unlabelled ones.
TOXIC_SAMPLE = 3_000
UNLABELLED_SAMPLE = 12_000
# A word or word beginning is a feature if so many of the sampled toxic texts have it, and if, by the class
# prior, so large a share of all texts that have it is toxic.
LEAST_TEXTS = 5
LEAST_SHARE = 0.5
BEGINNINGS = (4, 5, 7)
STEPS = 1_500
BATCH = 400
THRESHOLD = 0.3

# Words are runs of 0-9, a-z and non-ASCII characters, after A-Z are lower-cased.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def terms(text: bytes) -> set[bytes]:
    """The text's distinct words, and their beginnings marked with a dash: inflected forms share them."""
    words = set(text.translate(WORD_BYTES).split())
    return words.union(*({w[:n] + b"-" for w in words if len(w) >= n} for n in BEGINNINGS))


@dataclass
class ToxicityModel:
    terms: dict[bytes, int]
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The probability that each text is toxic."""
        found = [[self.terms[w] for w in self.terms.keys() & terms(t)] for t in texts]
        margins = np.array([self.weights[f].sum() if f else 0.0 for f in found]) + self.bias
        return 1 / (1 + np.exp(-np.clip(margins, -500, 500)))


def _slopes(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Derivatives of the logistic losses of calling each text toxic, and of calling it clean."""
    p = 1 / (1 + np.exp(-margins))
    return p - 1, p


def fit_toxicity(toxic: list[bytes], unlabelled: list[bytes], prior: float, steps: int = STEPS, seed: int = 11) -> ToxicityModel:
    """Fits a logistic classifier over terms by non-negative positive-unlabelled learning.

    The risk is prior * R(toxic called clean -> toxic) + max(0, R(unlabelled called clean) - prior *
    R(toxic called clean)). While the second part of a batch is negative, which only overfitting makes it,
    the step goes against it instead. Without toxic texts every score is the prior.
    """
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    start = float(np.log(prior / (1 - prior)))
    # Counting one text at a time, and only numbers of the terms that may be chosen, keeps the memory small.
    counts = Counter()
    for text in toxic:
        counts.update(terms(text))
    frequent = {t: i for i, t in enumerate(sorted(t for t, n in counts.items() if n >= LEAST_TEXTS))}
    sides = [[np.array([frequent[t] for t in frequent.keys() & terms(text)], np.int32) for text in side] for side in (toxic, unlabelled)]
    in_toxic, in_others = (np.bincount(np.concatenate([np.zeros(0, np.int32), *side]), minlength=len(frequent)) for side in sides)
    # The one text more keeps a rare term from looking toxic because the sample lacks it.
    share = prior * in_toxic / max(1, len(toxic)) / ((in_others + 1) / max(1, len(unlabelled)))
    number = np.where(share >= LEAST_SHARE, np.cumsum(share >= LEAST_SHARE) - 1, -1)
    chosen = {t: int(number[i]) for t, i in frequent.items() if number[i] >= 0}
    sides = [[number[found][number[found] >= 0] for found in side] for side in sides]
    weights = np.zeros(len(chosen))
    if not toxic or not unlabelled:
        return ToxicityModel(chosen, weights, start)
    random = np.random.default_rng(seed)
    value = np.append(weights, start)
    mean, square = np.zeros_like(value), np.zeros_like(value)
    total = np.zeros_like(value)
    for step in range(1, steps + 1):
        gradients, clean_risks = [], []
        for side in sides:
            batch = [side[i] for i in random.integers(len(side), size=BATCH)]
            owner = np.repeat(np.arange(BATCH), [len(found) for found in batch])
            features = np.concatenate(batch)
            margins = np.clip(np.bincount(owner, value[features], BATCH) + value[-1], -50, 50)
            clean_risks.append(np.logaddexp(0, margins).mean())
            gradients.append([
                np.append(np.bincount(features, slope[owner], len(chosen)), slope.sum()) / BATCH for slope in _slopes(margins)
            ])
        (toxic_as_toxic, toxic_as_clean), (_, other_as_clean) = gradients
        rest = other_as_clean - prior * toxic_as_clean
        gradient = prior * toxic_as_toxic + rest if clean_risks[1] - prior * clean_risks[0] >= 0 else -rest
        gradient[:-1] += 3e-4 * value[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        value -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        if step > steps // 2:
            total += value
    total /= steps - steps // 2
    return ToxicityModel(chosen, total[:-1], float(total[-1]))


def _sampled(docs: DataFrame, most: int) -> list[bytes]:
    """About ``most`` texts, or all if there are fewer, drawn by ``doc_id``: copies of a text are drawn one by one."""
    share = F.lit(most / max(docs.count(), 1))
    chosen = docs.where(F.abs(F.xxhash64("doc_id", F.lit(most)).cast("double")) <= share * float(1 << 63))
    return [(r[0] or "").encode() for r in chosen.select("text").toLocalIterator()]


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    The class prior is the toxic share of all labelled documents. The two samples of text are bounded by
    ``TOXIC_SAMPLE`` and ``UNLABELLED_SAMPLE``.
    """
    labels = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labelled = docs.select("doc_id").join(labels, "doc_id")
    prior = labelled.agg(F.avg("toxic")).first()[0] or 0.0
    toxic = docs.select("doc_id", "text").join(labels.where("toxic = 1"), "doc_id", "left_semi")
    return fit_toxicity(_sampled(toxic, TOXIC_SAMPLE), _sampled(docs, UNLABELLED_SAMPLE), prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, the probability that ``text`` is toxic.

    NULL and empty texts have no words and get the score of such a text. Whole texts are scored; rows stay
    in place and keep their other columns.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def scored(texts: pa.Array) -> pa.Array:
        parts = [sent.value.scores(group) for _, group in text_groups(texts)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return docs.withColumn("score", F.arrow_udf(scored, "double")("text"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity; the labels of a quarter of the documents are held out from learning."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    docs = docs.select("doc_id", "text", F.expr("crc32(cast(doc_id as string)) % 4 = 2").alias("held_out"))
    model = learn_toxicity(docs.where(~F.col("held_out")), labels)
    return score_toxicity(docs, model).select("doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
