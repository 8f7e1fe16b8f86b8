"""Near-duplicate documents by b-bit MinHash.

Each document's shingle set is reduced to minima under many hash functions. Bands of whole minima
propose pairs; only the low bits of the minima are kept to estimate a pair's similarity, corrected for
chance agreement, by counting bits. Pairs that may reach the threshold are confirmed on full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stressline.llm.components import connected_components
from stressline.llm.storage import stored
from stressline.llm.text_rows import text_groups
from stressline.sources.tables import read_table

SHINGLE = 5
PERCENT = 75
HASHES = 192
BITS = 2
# At a similarity of 0.75, one pair in 30,000 shares none of the 38 bands of 5 minima.
ROWS = 5
BANDS = HASHES // ROWS
# Pairs whose estimate is this far below the threshold, five standard deviations, are not confirmed.
MARGIN = 0.19
# Shingles that at most so many sets hold are matched set by set.
RARE = 16
# Bytes of text hashed at once; each takes up to 40 bytes of memory meanwhile.
HASHED_BYTES = 1_000_000

_random = np.random.default_rng(20240229)
BYTE_VALUES = _random.integers(0, 2**64, 256, np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
PLACE_FACTORS = _random.integers(0, 2**64, SHINGLE, np.uint64) | np.uint64(1)
FACTORS = _random.integers(0, 2**64, HASHES, np.uint64) | np.uint64(1)
OFFSETS = _random.integers(0, 2**64, HASHES, np.uint64)
BAND_FACTORS = _random.integers(0, 2**64, ROWS, np.uint64) | np.uint64(1)

BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def shingle_sets(texts: list[bytes], size: int = SHINGLE) -> list[np.ndarray]:
    """The sorted distinct shingles of each text as 64-bit hashes of ``size`` consecutive words.

    Words are runs of anything but ASCII blanks, with A-Z lower-cased. A text of fewer words is one
    shingle; one without words has none. All words are hashed at once, from running sums over the
    joined texts.
    """
    data = np.frombuffer(b" ".join([b"", *(t.lower() for t in texts), b""]), np.uint8)
    edges = np.flatnonzero(np.diff(BLANK[data])) + 1
    starts, ends = edges[::2], edges[1::2]
    sums = np.cumsum(BYTE_VALUES[data] * _powers(BASE, len(data)), dtype=np.uint64)
    hashes = _mixed((sums[ends - 1] - sums[starts - 1]) * _powers(BASE_INVERSE, len(data))[starts])
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    bounds = np.concatenate([[0], np.searchsorted(starts, text_ends)])
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        words, n = hashes[a:b], min(size, b - a)
        if not n:
            sets.append(words)
            continue
        total = np.full(b - a - n + 1, n, np.uint64)
        for k in range(n):
            total += words[k : len(words) - n + 1 + k] * PLACE_FACTORS[k]
        sets.append(np.unique(_mixed(total)))
    return sets


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set, by blocks of bounded size."""
    least = np.full(HASHES, 2**64 - 1, np.uint64)
    for i in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[i : i + 4096, None] * FACTORS + OFFSETS).min(axis=0), out=least)
    return _mixed(least)


def signature(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The band keys, and the low bits of the minima: one run of 64-bit words for each bit."""
    least = minima(shingles)
    bands = _mixed((least[: BANDS * ROWS].reshape(BANDS, ROWS) * BAND_FACTORS).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
    planes = [np.packbits((least >> np.uint64(b) & np.uint64(1)).astype(bool)).view(np.int64) for b in range(BITS)]
    return bands.view(np.int64), np.concatenate(planes)


def sign(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, digest, bands, low_bits); equal digests mean equal shingle sets. The last
    three are NULL for a text without words."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_groups(batch.column(1), HASHED_BYTES):
                sets = shingle_sets(texts)
                signatures = [signature(s) if len(s) else (None, None) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(texts)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                        pa.array([s[0] for s in signatures], pa.list_(pa.int64())),
                        pa.array([s[1] for s in signatures], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "digest", "bands", "low_bits"],
                )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        signed, "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>, low_bits array<bigint>"
    )


def full_sets(docs: DataFrame) -> DataFrame:
    """(class_id, shingles) for documents (class_id, text)."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_groups(batch.column(1), HASHED_BYTES):
                shingles = pa.array([s.view(np.int64) for s in shingle_sets(texts)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), shingles], ["class_id", "shingles"])

    return docs.select("class_id", "text").mapInArrow(sets, "class_id bigint, shingles array<bigint>")


def estimated_similarity(a: str, b: str) -> Column:
    """Similarity from two columns of low bits: the share of hash functions whose bits all agree,
    less the 1 in 2^BITS that agrees by chance."""
    words = HASHES // 64
    differ = [" | ".join(f"({a}[{p * words + w}] ^ {b}[{p * words + w}])" for p in range(BITS)) for w in range(words)]
    agree = f"1 - ({' + '.join(f'bit_count({d})' for d in differ)}) / {HASHES}d"
    return F.expr(f"({agree} - {0.5**BITS}) / {1 - 0.5**BITS}")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b), with any further columns, whose full sets are similar enough."""
    columns = pairs.columns
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("class_id").alias(side), F.col("shingles").alias(f"{side}_set")), side)
    return (
        pairs.withColumn("common", F.size(F.array_intersect("a_set", "b_set")))
        .where(100 * F.col("common") >= percent * (F.size("a_set") + F.size("b_set") - F.col("common")))
        .select(columns)
    )


def _rare_shingles(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What few sets have in common: (class_id, size, frequent), the number of shingles and how many of them more
    than ``RARE`` sets hold; and (a, b, common), the number of rarer shingles of each pair that has any.

    Two sets have at most the smaller ``frequent`` and ``common`` together in common.
    """
    held = sets.select("class_id", F.explode("shingles").alias("shingle"))
    rare = stored(held.join(held.groupBy("shingle").agg(F.count("*").alias("n")).where(F.col("n") <= RARE), "shingle"))
    own = rare.groupBy("class_id").agg(F.count("*").alias("rare"))
    sizes = sets.select("class_id", F.size("shingles").alias("size")).join(own, "class_id", "left").select(
        "class_id", "size", (F.col("size") - F.coalesce("rare", F.lit(0))).alias("frequent")
    )
    # Texts that share one passage share many shingles, so equal lists of holders are counted before they are paired.
    holders = rare.where("n > 1").groupBy("shingle").agg(F.sort_array(F.collect_list("class_id")).alias("ids"))
    pairs = holders.groupBy("ids").agg(F.count("*").alias("n")).select("ids", "n", F.explode("ids").alias("a"))
    pairs = pairs.select("n", "a", F.explode(F.filter("ids", lambda b: b > F.col("a"))).alias("b"))
    return sizes, pairs.groupBy("a", "b").agg(F.sum("n").alias("common"))


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each document (doc_id, text).

    Documents are linked when their sets of five-word shingles have a Jaccard similarity of at least
    ``percent`` / 100. ``component_id`` is the smallest doc_id that links reach; that document is kept.
    NULL and empty texts are linked with nothing. Repeated rows return as often as they come.

    Documents with equal sets are one class from the start. Each class is first compared with one other:
    the most central class that it shares a bucket with, central meaning that it shares most buckets with
    others. That joins a large group of near copies without comparing its pairs. What remains apart is then
    compared with every class of its buckets outside its own component, so no proposed link between
    components is lost. Copies that were edited too much hold many shingles that few others hold; counting those
    settles most of their pairs before they are listed.
    """
    signed = stored(sign(docs))
    classes = signed.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("class_id"), F.first("bands").alias("bands"), F.first("low_bits").alias("low_bits")
    )
    members = classes.select("class_id", "low_bits", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(shared, "bucket"))
    central = members.groupBy("class_id").agg(F.sum("n").alias("weight"))
    hubs = members.select("bucket", "class_id").join(central, "class_id").groupBy("bucket").agg(
        F.max_by(F.col("class_id"), F.struct("weight", -F.col("class_id"))).alias("hub"), F.max("weight").alias("weight")
    )
    low_bits = members.groupBy("class_id").agg(F.first("low_bits").alias("low_bits"))
    near = estimated_similarity("a_low_bits", "b_low_bits") >= percent / 100 - MARGIN

    wanted = members.select("class_id").distinct()
    sets = stored(full_sets(docs.select(F.col("doc_id").cast("bigint").alias("class_id"), "text").join(wanted, "class_id")).dropDuplicates(["class_id"]))

    to_hub = (
        members.join(hubs, "bucket").where("class_id <> hub").groupBy(F.col("class_id").alias("b"))
        .agg(F.max_by(F.col("hub"), F.struct("weight", -F.col("hub"))).alias("a"), F.first("low_bits").alias("b_low_bits"))
        .join(low_bits.select(F.col("class_id").alias("a"), F.col("low_bits").alias("a_low_bits")), "a")
        .where(near).select("a", "b")
    )
    links = stored(_confirmed(to_hub, sets, percent))
    joined = connected_components(links).withColumnRenamed("node", "class_id")

    placed = stored(
        members.join(joined, "class_id", "left").select("bucket", "class_id", "low_bits", F.coalesce("component_id", "class_id").alias("component_id"))
    )
    largest = placed.groupBy("bucket", "component_id").agg(F.count("*").alias("n")).groupBy("bucket").agg(
        F.max_by("component_id", F.struct("n", "component_id")).alias("largest"), F.count("*").alias("components")
    ).where("components > 1")
    mixed = placed.join(largest, "bucket")
    sizes, rare_pairs = _rare_shingles(sets.join(mixed.select("class_id").distinct(), "class_id"))
    sizes = stored(sizes.join(placed.select("class_id", "component_id").distinct(), "class_id"))
    mixed = mixed.join(sizes.drop("component_id"), "class_id")

    def side(rows: DataFrame, name: str, *keys: str) -> DataFrame:
        return rows.select(*keys, *(F.col(c).alias(name if c == "class_id" else f"{name}_{c}") for c in rows.columns if c not in keys))

    def possible(common: Column) -> Column:
        return (F.col("a_component_id") != F.col("b_component_id")) & (100 * common >= percent * (F.col("a_size") + F.col("b_size") - common))

    frequent = F.least("a_frequent", "b_frequent")
    apart = side(mixed.where("component_id <> largest").drop("largest", "components"), "a", "bucket")
    others = side(mixed.drop("largest", "components"), "b", "bucket")
    across = apart.join(others, (apart["bucket"] == others["bucket"]) & possible(frequent) & near)
    by_rare = rare_pairs.join(side(sizes, "a"), "a").join(side(sizes, "b"), "b").where(possible(frequent + F.col("common")))
    ends = [F.struct(F.col(end).alias("id"), F.col(f"{end}_component_id").alias("component")) for end in ("a", "b")]
    ends = [F.least(*ends).alias("low"), F.greatest(*ends).alias("high")]
    across = across.select(*ends).unionByName(by_rare.select(*ends)).distinct().select(
        F.col("low.id").alias("a"), F.col("high.id").alias("b"), F.col("low.component").alias("a_component"), F.col("high.component").alias("b_component")
    )
    # Components are joined by their ids, so the pairs between two of them count once.
    bridges = _confirmed(across, sets, percent).select(F.col("a_component").alias("a"), F.col("b_component").alias("b"))
    merged = connected_components(bridges).select(F.col("node").alias("component_id"), F.col("component_id").alias("merged_id"))
    components = placed.select("class_id", "component_id").distinct().join(merged, "component_id", "left").select(
        "class_id", F.coalesce("merged_id", "component_id").alias("component_id")
    )

    named = classes.select("digest", "class_id").join(components, "class_id", "left").select("digest", F.coalesce("component_id", "class_id").alias("component_id"))
    return (
        signed.select("doc_id", "n_shingles", "digest").join(named, "digest", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near duplicates and whether it is the one to keep."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
