"""Log-probabilities of text by logistic context mixing.

Text is predicted bit by bit. Several predictors, each with the last few bytes as its context, know how often
both bits came there in training text. Contexts run on from word to word. Their log-odds are mixed with weights that depend on the bit's place, and
the mixed probability is refined by a map from what was predicted to what happened.

A byte's probability depends on itself and the six bytes before it. So these strings of seven bytes are
counted over the whole corpus, each different one is scored once, and a text is the sum of its strings. Every
context has counts of its own, and weights and map are learned from all training text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stressline.llm.storage import stored
from stressline.llm.text_rows import text_groups
from stressline.sources.tables import read_table

# Bytes of context of each predictor. The contexts up to SHORT bytes are few enough for every task to hold.
ORDERS = (1, 2, 3, 4, 6)
SHORT = 2
LONGEST = max(ORDERS)
PRIOR = 0.1
# Steps of the search for the mixing weights.
ROUNDS = 6
# A bit's weights depend on its place in byte and word and on how many predictors know its context.
GATES, STEPS = 32 * (len(ORDERS) + 1), 25
# Strings that are looked at together, and that a task counts before it hands them on.
CHUNK = 250_000
SLICE = 20_000
# Groups that contexts are dealt into, for each partition.
CONTEXT_GROUPS = 16
COUNTED_STRINGS = 2_500_000
# Bytes of text whose strings are looked at together; each takes about 50 bytes of memory.
TEXT_BYTES = 1_000_000
# The most frequent words and strings, whose scores every task holds; documents' others are joined.
HEAD_WORDS = 65_536
HEAD_STRINGS = 1 << 21
# Words that are counted before a task hands them on.
COUNTED_WORDS = 300_000

# The end of a text is a word that no text can hold: blanks never occur in words.
END = b" "


def text_words(text: bytes) -> list[bytes]:
    """Runs of anything but ASCII blanks, with A-Z lower-cased."""
    return text.lower().split()


def byte_strings(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts' words after its context, as one number, and where each text begins.

    The number holds the context's bytes from the last one back, then the byte itself, so that in order of
    these numbers the strings of every context lie side by side. Words are closed by a blank, texts by another.
    """
    padded = [b" " * LONGEST + b" ".join([*text_words(t), END]) for t in texts]
    data = np.frombuffer(b"".join(padded), np.uint8).astype(np.int64)
    lengths = np.array([len(t) for t in padded])
    begins = np.cumsum(lengths) - lengths
    strings = np.zeros(len(data) - LONGEST, np.int64)
    for back in range(1, LONGEST + 1):
        strings = strings << 8 | data[LONGEST - back : len(data) - back]
    strings = strings << 8 | data[LONGEST:]
    real = np.ones(len(data), bool)
    real[begins[:, None] + np.arange(LONGEST)] = False
    return strings[real[LONGEST:]], begins - LONGEST * np.arange(len(texts))


def add_equal(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, with the sums of their counts."""
    by = np.argsort(keys, kind="stable")
    keys, n = keys[by], n[by]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(n, first) if len(first) else n


def pairs_of(strings: np.ndarray, order: int) -> np.ndarray:
    """The last ``order`` bytes of context and the byte, as one number."""
    return strings >> 8 * (LONGEST + 1 - order) << 8 | strings & 255


def bit_counts(pairs: np.ndarray, n: np.ndarray) -> np.ndarray:
    """For different pairs of context and byte, in order, how often a byte with the same first 0 to 8 bits
    came in that context."""
    sums = np.concatenate([[0], np.cumsum(n)])
    counts = np.empty((len(pairs), 9))
    for bits in range(9):
        first = np.flatnonzero(np.diff(pairs >> 8 - bits, prepend=-1))
        ends = np.append(first[1:], len(pairs)) if len(first) else first
        counts[:, bits] = np.repeat(sums[ends] - sums[first], ends - first)
    return counts


Short = dict[int, tuple[np.ndarray, np.ndarray]]


def short_contexts(pairs: np.ndarray, n: np.ndarray) -> Short:
    """Pairs and bit counts of each short order, from the pairs of the longest of them."""
    tables = {}
    for order in (k for k in ORDERS if k <= SHORT):
        keys, sums = add_equal(pairs >> 8 * (SHORT + 1 - order) << 8 | pairs & 255, n)
        tables[order] = keys, bit_counts(keys, sums)
    return tables


def evidence(strings: np.ndarray, n: np.ndarray, short: Short) -> Iterator[tuple[slice, np.ndarray]]:
    """Bit counts (strings, 9, orders) of every predictor, for a slice of the strings at a time.

    ``strings`` are in order and hold all strings of their contexts longer than ``SHORT``.
    """
    tables = []
    for order in ORDERS:
        pairs = pairs_of(strings, order)
        if order <= SHORT:
            keys, counts = short[order]
            tables.append((counts, np.searchsorted(keys, pairs)))
        else:
            keys, at = np.unique(pairs, return_inverse=True)
            tables.append((bit_counts(keys, np.bincount(at, n, len(keys))), at))
    for i in range(0, len(strings), SLICE):
        part = slice(i, i + SLICE)
        yield part, np.stack([counts[at[part]] for counts, at in tables], axis=2)


def bit_inputs(strings: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each predictor's log-odds (bits, orders) of the bit that came, and the gate of each bit.

    The other bit's log-odds are the same with the sign turned, and share the gate.
    """
    seen, same = counts[:, :-1], counts[:, 1:]
    inputs = np.log((same + PRIOR) / (seen - same + PRIOR))
    place = np.full(len(strings), 3)
    for back in (3, 2, 1):
        place[strings >> 8 * (LONGEST + 1 - back) & 255 == END[0]] = back - 1
    gates = (seen > 0).sum(axis=2) * 32 + place[:, None] * 8 + np.arange(8)
    return inputs.reshape(-1, len(ORDERS)), gates.ravel()


def mix(inputs: np.ndarray, gates: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The mixed probability of the bits that came, and the map's step."""
    odds = np.clip(np.einsum("ij,ij->i", inputs, weights[gates]), -11.5, 11.5)
    return 1 / (1 + np.exp(-odds)), np.rint(odds).astype(np.int64) + STEPS // 2


def learning_sums(strings: np.ndarray, n: np.ndarray, short: Short, weights: np.ndarray) -> np.ndarray:
    """What a round of learning needs from training text, summed for each gate: the log loss, its gradient and
    curvature, and how often a bit came at each step of the map.

    The counts hold each occurrence itself, so it is taken out before it is predicted.
    """
    size = len(ORDERS)
    total = np.zeros((GATES, 1 + size + size * size + STEPS))
    for part, counts in evidence(strings, n, short):
        learned = n[part] > 0
        inputs, gates = bit_inputs(strings[part][learned], counts[learned] - 1)
        times = np.repeat(n[part][learned], 8).astype(float)
        p, step = mix(inputs, gates, weights)
        total[:, 0] -= np.bincount(gates, times * np.log(p), GATES)
        missed = times * (1 - p)
        for a in range(size):
            slope = missed * inputs[:, a]
            total[:, 1 + a] += np.bincount(gates, slope, GATES)
            slope *= p
            for b in range(a + 1):
                curve = np.bincount(gates, slope * inputs[:, b], GATES)
                total[:, 1 + size + a * size + b] += curve
                if a != b:
                    total[:, 1 + size + b * size + a] += curve
        total[:, -STEPS:] += np.bincount(gates * STEPS + step, times, GATES * STEPS).reshape(GATES, STEPS)
    return total


def learn_mixing(sums_at) -> tuple[np.ndarray, np.ndarray]:
    """Mixing weights (gates, orders) and map (gates, steps), given ``learning_sums`` of all training text as
    a function of the weights.

    Every gate's weights follow Newton's method; a step that made its loss larger is halved.
    """
    size = len(ORDERS)
    weights = kept = np.full((GATES, size), 1 / size)
    loss, step, came = np.full(GATES, np.inf), np.zeros((GATES, size)), np.zeros((GATES, STEPS))
    for _ in range(ROUNDS):
        sums = sums_at(weights)
        better = sums[:, 0] <= loss
        curvature = sums[:, 1 + size : -STEPS].reshape(GATES, size, size) + np.eye(size)
        newton = np.linalg.solve(curvature, sums[:, 1 : 1 + size, None])[:, :, 0]
        loss, came = np.where(better, sums[:, 0], loss), np.where(better[:, None], sums[:, -STEPS:], came)
        kept = np.where(better[:, None], weights, kept)
        step = np.where(better[:, None], newton, step / 2)
        weights = kept + step
    start = 1 / (1 + np.exp(STEPS // 2 - np.arange(STEPS)))
    # Where one bit came at some log-odds, the other one did not at the opposite.
    return kept, (came + 20 * start) / (came + came[:, ::-1] + 20)


def string_scores(strings: np.ndarray, n: np.ndarray, short: Short, weights: np.ndarray, refined: np.ndarray) -> np.ndarray:
    """log10 of each string's last byte's probability after the others."""
    scores = np.empty(len(strings))
    for part, counts in evidence(strings, n, short):
        inputs, gates = bit_inputs(strings[part], counts)
        p, step = mix(inputs, gates, weights)
        scores[part] = np.log10(0.5 * p + 0.5 * refined[gates, step]).reshape(-1, 8).sum(axis=1)
    return scores


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) for every distinct word of ``docs`` (text, learn) and the end of texts; ``n`` counts the rows
    with ``learn`` only. Words are counted within tasks first."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def handed_on() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"]
            )
            counts.clear()
            return batch

        for batch in batches:
            for first, texts in text_groups(batch.column(0)):
                for text, learn in zip(texts, batch.column(1).slice(first, len(texts)).to_pylist()):
                    words = [*text_words(text), END]
                    counts.update(words if learn else dict.fromkeys(words, 0))
                if len(counts) > COUNTED_WORDS:
                    yield handed_on()
        yield handed_on()

    return docs.select("text", "learn").mapInArrow(counted, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def packed_numbers(numbers: np.ndarray) -> bytes:
    """8-byte numbers, most of them small, in little space: byte by byte, compressed."""
    return pa.compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def unpacked_numbers(packed: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that ``packed_numbers`` was given."""
    columns = np.frombuffer(pa.decompress(packed, 8 * count, codec="zstd"), np.uint8).reshape(8, count)
    return np.ascontiguousarray(columns.T).view(np.int64).ravel()


def string_counts(docs: DataFrame) -> DataFrame:
    """Every different string of ``docs`` (text, learn) with its count in the rows with ``learn``, in rows
    (strings, counts) of many, as 8-byte numbers. All strings that share three bytes of context are in one row.

    Contexts are dealt into groups by hash. A task sends all its strings of a group as one packed row.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = CONTEXT_GROUPS * partitions

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]

        def summed() -> tuple[np.ndarray, np.ndarray]:
            return add_equal(*map(np.concatenate, zip(*waiting)))

        def handed_on(strings: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            mixed = (strings >> 32).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            group = ((mixed >> np.uint64(32)) % np.uint64(groups)).astype(np.int32)
            by = np.argsort(group, kind="stable")
            starts = np.flatnonzero(np.diff(group[by], prepend=-1))
            parts = np.split(by, starts[1:]) if len(by) else []
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(group[by[starts]]), pa.array([len(part) for part in parts], pa.int64()),
                    pa.array([packed_numbers(np.diff(strings[part], prepend=0)) for part in parts], pa.binary()),
                    pa.array([packed_numbers(n[part]) for part in parts], pa.binary()),
                ],
                ["context_group", "size", "gaps", "counts"],
            )

        for batch in batches:
            for first, texts in text_groups(batch.column(0), TEXT_BYTES):
                learn = batch.column(1).slice(first, len(texts)).to_pylist()
                for flag in (True, False):
                    chosen = [t for t, known in zip(texts, learn) if bool(known) == flag]
                    if chosen:
                        strings, n = np.unique(byte_strings(chosen)[0], return_counts=True)
                        waiting.append((strings, n * flag))
                if sum(len(strings) for strings, _ in waiting) > COUNTED_STRINGS:
                    waiting = [summed()]
                    if len(waiting[0][0]) > 0.6 * COUNTED_STRINGS:
                        yield handed_on(*waiting.pop())
                        waiting = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        yield handed_on(*summed())

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        size, last = 0, None

        def row() -> pa.RecordBatch:
            summed = add_equal(*map(np.concatenate, zip(*waiting)))
            return pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in summed], ["strings", "counts"])

        for batch in batches:
            for group, count, gaps, counts in zip(*(column.to_pylist() for column in batch.columns)):
                if group != last and size >= CHUNK:
                    yield row()
                    waiting, size = [], 0
                waiting.append((np.cumsum(unpacked_numbers(gaps, count)), unpacked_numbers(counts, count)))
                size, last = size + count, group
        if size:
            yield row()

    return (
        docs.select("text", "learn").mapInArrow(counted, "context_group int, size bigint, gaps binary, counts binary")
        .repartition(partitions, "context_group").sortWithinPartitions("context_group")
        .mapInArrow(gathered, "strings binary, counts binary")
    )


def _rows_of_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for strings, counts in zip(*batch.columns):
            yield np.frombuffer(strings.as_buffer(), np.int64), np.frombuffer(counts.as_buffer(), np.int64)


def score_strings(counted: DataFrame) -> DataFrame:
    """(string, n, score) for the rows of ``string_counts``, with a model learned from all their counts."""
    context = counted.sparkSession.sparkContext

    def shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for strings, n in _rows_of_strings(batches):
            yield pa.RecordBatch.from_arrays([*map(pa.array, add_equal(pairs_of(strings, SHORT), n))], ["pair", "n"])

    pairs = counted.mapInArrow(shortened, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    short = context.broadcast(short_contexts(*(pairs[c].to_numpy() for c in ("pair", "n"))))

    def sums_at(weights: np.ndarray) -> np.ndarray:
        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(learning_sums(strings, n, short.value, weights) for strings, n in _rows_of_strings(batches))
            if isinstance(total, np.ndarray):
                yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

        width = 1 + len(ORDERS) + len(ORDERS) ** 2 + STEPS
        rows = counted.mapInArrow(summed, "sums binary").collect()
        return sum((np.frombuffer(r["sums"]).reshape(GATES, width) for r in rows), np.zeros((GATES, width)))

    weights, refined = learn_mixing(sums_at)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for strings, n in _rows_of_strings(batches):
            scores = string_scores(strings, n, short.value, weights, refined)
            yield pa.RecordBatch.from_arrays([*map(pa.array, (strings, n, scores))], ["string", "n", "score"])

    return counted.mapInArrow(scored, "string bigint, n bigint, score double")


def frequent_strings(scores: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """At most ``HEAD_STRINGS`` of the most frequent strings, in order, and their scores."""
    level = F.floor(8 * F.log2(F.col("n") + 1))
    sizes = scores.where("n > 0").groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    held = np.cumsum([r["count"] for r in sizes]) <= HEAD_STRINGS
    least = min((r["level"] for r, fits in zip(sizes, held) if fits), default=None)
    if least is None:
        return np.zeros(0, np.int64), np.zeros(0)
    head = scores.where((F.col("n") > 0) & (level >= least)).select("string", "score").toArrow()
    strings, values = head["string"].to_numpy(), head["score"].to_numpy()
    by = np.argsort(strings)
    return strings[by], values[by]


def mixing_scores(docs: DataFrame) -> DataFrame:
    """(doc_id, score) of ``docs`` (doc_id, text, learn), in parts that are still to be added up."""
    scores = stored(score_strings(stored(string_counts(docs))))
    head = docs.sparkSession.sparkContext.broadcast(frequent_strings(scores))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each document with the sum of its frequent strings, and one for each other string."""
        known, values = head.value
        for batch in batches:
            for first, texts in text_groups(batch.column(1), TEXT_BYTES):
                strings, begins = byte_strings(texts)
                strings, at = np.unique(strings, return_inverse=True)
                place = np.searchsorted(known, strings)
                found = np.zeros(len(strings), bool)
                inner = place < len(known)
                found[inner] = known[place[inner]] == strings[inner]
                value = np.zeros(len(strings))
                value[found] = values[place[found]]
                rest = np.flatnonzero(~found[at])
                doc = np.searchsorted(begins, rest, "right") - 1
                rest, times = np.unique(doc * len(strings) + at[rest], return_counts=True)
                doc, rest = np.divmod(rest, len(strings))
                whole = len(texts)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(first + np.concatenate([np.arange(whole), doc]))),
                        pa.array(np.concatenate([np.zeros(whole, np.int64), strings[rest]]), mask=np.arange(whole + len(rest)) < whole),
                        pa.array(np.concatenate([np.ones(whole, np.int64), times])),
                        pa.array(np.concatenate([np.add.reduceat(value[at], begins), np.zeros(len(rest))])),
                    ],
                    ["doc_id", "string", "times", "score"],
                )

    key = docs.schema["doc_id"].dataType.simpleString()
    parts = docs.select("doc_id", "text").mapInArrow(split, f"doc_id {key}, string bigint, times bigint, score double")
    rare = scores.select("string", F.col("score").alias("string_score"))
    return parts.join(rare, "string", "left").select(
        "doc_id", (F.col("score") + F.col("times") * F.coalesce("string_score", F.lit(0.0))).alias("score")
    )


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores ``docs`` (doc_id, text, learn) with models of the rows where ``learn`` is true.

    Per document: ``n_tokens`` (its words and one end), ``n_known`` (those that occur in training text),
    ``train_tokens`` (all training tokens), ``base_score`` (log10 probability under word frequencies with
    half a count added), ``score`` (log10 probability by context mixing) and ``n_bytes``. NULL and empty
    texts are just an end. Rows that share a doc_id are scored as one text in parts.

    Every task holds the scores of the most frequent words; a document's other words are summed by a join,
    in which no word is frequent.
    """
    spark = docs.sparkSession
    words = stored(word_counts(docs))
    total, distinct = words.agg(F.sum("n"), F.count(F.when(F.col("n") > 0, 1))).first()
    total = total or 0
    words = words.withColumn("base", F.log10((F.col("n") + 0.5) / (total + 0.5 * (distinct + 1))))
    head = {
        bytes(r["word"]): (float(r["n"] > 0), r["base"])
        for r in words.orderBy(F.desc("n"), "word").limit(HEAD_WORDS).collect()
    }
    sent_head = spark.sparkContext.broadcast((dict(zip(head, range(len(head)))), np.array(list(head.values())).reshape(-1, 2)))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each document with the sums of its frequent words, and one for each other word."""
        known, values = sent_head.value
        for batch in batches:
            for first, texts in text_groups(batch.column(1)):
                doc, word, times, tokens, size, sums = [], [], [], [], [], []
                for i, text in enumerate(texts, first):
                    found = [*text_words(text), END]
                    at = np.array([*map(known.get, found, [-1] * len(found))])
                    doc.append(i)
                    word.append(None)
                    times.append(1)
                    tokens.append(len(found))
                    size.append(len(text))
                    sums.append(values[at[at >= 0]].sum(axis=0))
                    rest = Counter([found[k] for k in np.flatnonzero(at < 0).tolist()])
                    doc += [i] * len(rest)
                    word += rest
                    times += rest.values()
                    tokens += [0] * len(rest)
                    size += [0] * len(rest)
                    sums += [(0.0, 0.0)] * len(rest)
                sums = np.array(sums)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(doc)), pa.array(word, pa.binary()), pa.array(times, pa.int64()),
                        pa.array(tokens, pa.int64()), pa.array(size, pa.int64()), *(pa.array(sums[:, k]) for k in range(2)),
                    ],
                    ["doc_id", "word", "times", "n_tokens", "n_bytes", "known", "base"],
                )

    key = docs.schema["doc_id"].dataType.simpleString()
    parts = docs.select("doc_id", "text").mapInArrow(
        split, f"doc_id {key}, word binary, times bigint, n_tokens bigint, n_bytes bigint, known double, base double"
    )
    rare = words.select("word", (F.col("n") > 0).cast("double").alias("word_known"), F.col("base").alias("word_base"))
    add = lambda column: (F.col(column) + F.col("times") * F.coalesce(f"word_{column}", F.lit(0.0))).alias(column)
    frequencies = parts.join(rare, "word", "left").select("doc_id", "n_tokens", "n_bytes", add("known"), add("base"))
    return frequencies.unionByName(mixing_scores(docs), allowMissingColumns=True).groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("known").cast("bigint").alias("n_known"), F.lit(total).cast("bigint").alias("train_tokens"),
        F.sum("base").alias("base_score"), F.sum("score").alias("score"), F.sum("n_bytes").alias("n_bytes"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log-probability under both models; a fifth of the documents is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", F.expr("crc32(cast(doc_id as string)) % 5 <> 1").alias("learn"))
    bits = F.try_divide(-F.col("score") / F.log10(F.lit(2.0)), F.col("n_bytes"))
    return score_texts(docs).select(
        "doc_id", F.expr("crc32(cast(doc_id as string)) % 5 = 1").alias("held_out"),
        "n_tokens", "n_known", "train_tokens", "base_score", "score", bits.alias("bits_per_byte"),
    )
