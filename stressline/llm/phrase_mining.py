"""Collocations: phrases whose words stand together far more often than their parts would by chance.

Phrases are counted as stripes: each prefix keys a counter of the words that follow it. Tasks count their own texts
and send one row for each stripe; the stripes of a prefix are then added up word by word. The empty prefix counts
single words. A phrase can only be frequent if the phrases one word shorter inside it are, so each length is counted
only where both of them may be. That is looked up in a table of bits of fixed size, which errs only towards counting.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stressline.llm.storage import stored
from stressline.sources.tables import read_table

# Capitals become small letters, tabs blanks, and everything that ends a piece a full stop.
CAPITALS, ENDS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b".,;:!?\n\v\f\r"
AS_READ = bytes.maketrans(CAPITALS + ENDS + b"\t", CAPITALS.lower() + b"." * len(ENDS) + b" ")
# Stands for a piece's end between words; as an entry of the empty prefix, for the number of all words.
END = "."
# Text counted at once in a task, in bytes.
RUN = 8_000_000
# A prefix with very many followers is dealt into so many stripes, by the word that follows.
STRIPES = 16
# Bits of the table that tells which phrases may be frequent.
BITS = 1 << 27
UNKNOWN_LANGUAGE = "und"

STRIPE = pa.schema([
    ("lang", pa.string()), ("prefix", pa.string()), ("stripe", pa.int32()),
    ("words", pa.list_(pa.string())), ("counts", pa.list_(pa.int64())),
])


def word_numbers(words: pa.Array | np.ndarray) -> np.ndarray:
    """A 64-bit number for each word, the same in every task."""
    return pd.util.hash_array(np.asarray(words, dtype=object), categorize=False)


def extended(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The numbers of phrases after one more word each."""
    mixed = (phrases ^ (words >> np.uint64(7))) * np.uint64(0x9E3779B97F4A7C15) + words
    return mixed ^ (mixed >> np.uint64(32))


def runs_of_text(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """(language, texts joined by full stops) in runs of about ``RUN`` bytes, cut where a piece ends."""
    texts: dict[str, list[bytes]] = {}
    for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.large_binary())):
        texts.setdefault(lang, []).append(text.as_py() or b"")
    for lang, own in texts.items():
        joined = b".".join(own).translate(AS_READ)
        start = 0
        while start < len(joined):
            end = joined.find(b".", start + RUN)
            end = len(joined) if end < 0 else end
            yield lang, joined[start:end]
            start = end


def count_stripes(lang: str, text: bytes, lengths: list[int], frequent: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """The stripes of phrases of the given numbers of words in a text.

    ``frequent`` has a bit for each phrase one word shorter that may be frequent; without it, all are counted.
    """
    tokens = pa.array(text.replace(b".", b" . ").split() + [b"."], pa.binary()).dictionary_encode()
    names, ids = tokens.dictionary.cast(pa.string()), tokens.indices.to_numpy().astype(np.int64)
    end = names.index(END).as_py()
    stripe = (word_numbers(names) % np.uint64(STRIPES)).astype(np.int64)
    whole = ids != end  # whether no piece ends among the words from here on
    for length in range(1, max(lengths) + 1):
        if length > 1:
            whole = whole[:-1] & (ids[length - 1 :] != end)
        if length not in lengths:
            continue
        at = np.flatnonzero(whole)
        if frequent is not None:
            at = at[_both_frequent(lang, word_numbers(names), ids, at, length, frequent)]
        if not len(at):
            continue
        prefix = np.zeros(len(at), np.int64)
        for i in range(length - 1):
            prefix = np.unique(prefix * len(names) + ids[at + i], return_inverse=True)[1]
        word = ids[at + length - 1]
        group = prefix * STRIPES + stripe[word]
        phrases, first, counts = np.unique(group * len(names) + word, return_index=True, return_counts=True)
        starts = np.flatnonzero(np.diff(phrases // len(names), prepend=-1))
        heads = at[first[starts]]
        words = [names.take(pa.array(ids[heads + i])) for i in range(length - 1)]
        prefixes = pc.binary_join_element_wise(*words, " ") if words else pa.array([""] * len(starts))
        offsets = pa.array(np.append(starts, len(phrases)), pa.int32())
        followers = names.take(pa.array(phrases % len(names)))
        yield pa.RecordBatch.from_arrays([
            pa.array([lang] * len(starts), pa.string()), prefixes, pa.array(stripe[word[first[starts]]], pa.int32()),
            pa.ListArray.from_arrays(offsets, followers), pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64())),
        ], schema=STRIPE)
    if 1 in lengths:
        words = int((ids != end).sum())
        yield pa.RecordBatch.from_pylist([{"lang": lang, "prefix": "", "stripe": -1, "words": [END], "counts": [words]}], STRIPE)


def _both_frequent(lang: str, numbers: np.ndarray, ids: np.ndarray, at: np.ndarray, length: int, frequent: np.ndarray) -> np.ndarray:
    """Whether the phrases without the last and without the first word may both be frequent."""
    known = np.ones(len(at), bool)
    for shift in (0, 1):
        phrase = np.full(len(at), word_numbers([lang])[0])
        for i in range(length - 1):
            phrase = extended(phrase, numbers[ids[at + shift + i]])
        known &= _is_set(frequent, phrase)
    return known


def _is_set(bits: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    places = phrases % np.uint64(BITS)
    return (bits[(places >> np.uint64(6)).astype(np.int64)] >> (places & np.uint64(63))) & np.uint64(1) == 1


def phrase_bits(phrases: DataFrame) -> np.ndarray:
    """The table of bits in which the phrases (lang, phrase) are set; at most 16 MB, however many there are."""

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            number = word_numbers(batch["lang"])
            for _, words in batch["phrase"].str.split(" ", expand=True).items():
                number = extended(number, word_numbers(words))
            yield pd.DataFrame({"place": (number % np.uint64(BITS)).astype(np.int64)})

    rows = (
        phrases.select("lang", "phrase").mapInPandas(places, "place bigint")
        .groupBy(F.expr("place div 64").alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits"))
        .toPandas()
    )
    bits = np.zeros(BITS // 64, np.uint64)
    bits[rows["at"]] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return bits


def frequent_phrases(docs: DataFrame, longest: int = 5, least: int = 100) -> DataFrame:
    """(lang, phrase, size, count): all phrases of up to ``longest`` words that occur ``least`` times or more.

    The row with the phrase ``.`` counts the language's words.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    levels, frequent = [], None
    for lengths in [[1, 2], *[[n] for n in range(3, longest + 1)]]:
        bits = texts.sparkSession.sparkContext.broadcast(frequent)

        def stripes(batches: Iterator[pa.RecordBatch], lengths=lengths, bits=bits) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for lang, text in runs_of_text(batch):
                    yield from count_stripes(lang, text, lengths, bits.value)

        sent = texts.mapInArrow(stripes, "lang string, prefix string, stripe int, words array<string>, counts array<bigint>")
        # All rows of a stripe meet in one task, so adding them up by word needs no further exchange.
        merged = (
            sent.repartition("lang", "prefix", "stripe")
            .select("lang", "prefix", "stripe", F.inline(F.arrays_zip("words", "counts")))
            .groupBy("lang", "prefix", "stripe", "words").agg(F.sum("counts").alias("count"))
            .where(F.col("count") >= least)
        )
        phrase = F.when(F.col("prefix") == "", F.col("words")).otherwise(F.concat_ws(" ", "prefix", "words"))
        size = F.when(F.col("prefix") == "", 1).otherwise(F.size(F.split("prefix", " ")) + 1)
        levels.append(stored(merged.select("lang", phrase.alias("phrase"), size.alias("size"), "count")))
        frequent = phrase_bits(levels[-1].where(F.col("size") == lengths[-1]))
    found = levels[0]
    for level in levels[1:]:
        found = found.unionByName(level)
    return found


def cut_score() -> Column:
    """floor(1000 a n / (l r)), exactly, for counts of up to 17 digits whose products have up to 35."""
    exact = "cast({} as decimal(17, 0))".format
    return F.expr(f"(1000 * ({exact('a')} * {exact('n')})) div ({exact('l')} * {exact('r')})")


def mine_phrases(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``top`` collocations of 2 to ``longest`` words.

    ``docs`` has (text, lang). A-Z are lower-cased; phrases don't run across ``. , ; : ! ?`` or line ends, and words
    are what blanks and tabs separate. ``a`` is how often the phrase occurs, at least ``least`` times, and ``n`` how many
    words the language has. Cut in two, the phrase scores floor(1000 a n / (l r)), where ``l`` and ``r`` count its parts;
    the cut with the lowest score counts, the first of equal ones. A phrase that occurs only inside one longer phrase
    is left out. Ties in rank go to the more frequent phrase, then to the smaller one in byte order.

    NULL and empty texts have no words; a NULL ``lang`` counts as ``und``. Languages without a frequent phrase give no
    rows, nor does an empty table.
    """
    found = stored(frequent_phrases(docs, longest, least))
    words = F.split("phrase", " ")
    phrases = found.where((F.col("size") > 1)).withColumn("words", words)
    join = lambda start, size: F.array_join(F.slice("words", start, size), " ")

    # A longer phrase as frequent as one inside it has, next to that one, a phrase one word longer as frequent.
    inside = phrases.where(F.col("size") > 2).select(
        "lang", "count", F.explode(F.array(join(F.lit(1), F.col("size") - 1), join(F.lit(2), F.col("size") - 1))).alias("phrase")
    ).groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    kept = phrases.join(inside, ["lang", "phrase"], "left").where(F.coalesce(F.col("longer") < F.col("count"), F.lit(True)))

    counts = found.select("lang", F.col("phrase").alias("part"), F.col("count").alias("part_count"))
    cuts = kept.select("lang", "phrase", "words", "size", F.col("count").alias("a"), F.explode(F.expr("sequence(1, size - 1)")).alias("cut"))
    sides = (
        cuts.withColumn("part", join(F.lit(1), F.col("cut")))
        .join(counts.withColumnRenamed("part_count", "l"), ["lang", "part"])
        .withColumn("part", join(F.col("cut") + 1, F.col("size") - F.col("cut")))
        .join(counts.withColumnRenamed("part_count", "r"), ["lang", "part"])
        .join(found.where(F.col("phrase") == END).select("lang", F.col("count").alias("n")), "lang")
    )
    scored = sides.withColumn("score", cut_score()).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("best")
    ).select("lang", "phrase", "best.*")

    # First in shares of each language, so that no task ranks all phrases of a common one.
    order = "order by score desc, a desc, phrase"
    shares = scored.selectExpr("*", f"row_number() over (partition by lang, pmod(xxhash64(phrase), 64) {order}) as place")
    ranks = shares.where(F.col("place") <= top).selectExpr("*", f"cast(row_number() over (partition by lang {order}) as bigint) as rank")
    return ranks.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language, for word lists and tokenizer vocabularies."""
    return mine_phrases(read_table(spark, tables_dir, "documents"))
