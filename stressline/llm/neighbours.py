"""Nearest vectors by multi-probe hashing with p-stable projections.

Each table cuts a few random directions into slots of equal width; a vector's slots name its bucket. Near vectors
often fall into neighbouring slots, so a query also visits the buckets around its own. How far it must go for a
bucket, the sum of its squared distances to that bucket's slots, orders buckets by their estimated success. How far
is far enough is measured on a sample of the vectors, so clustered vectors need few visits and vectors without any
structure need many. What the visited buckets hold is compared by exact distances.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stressline.llm.storage import stored
from stressline.sources.tables import read_table

TABLES = 2
# Vectors in an average bucket, and at most in the part of a bucket that one group compares.
BUCKET = 2048
PART = 8192
# Vectors drawn to choose the slots and to measure how far queries must go.
SAMPLE = 2000
# Share of the sample's true neighbours that lie within reach of their queries.
REACHED = 0.97
SEED = 20


def usable(vector: str) -> Column:
    """Whether a vector has components, all of them finite, and not only zeros."""
    return F.coalesce(F.expr(
        f"size({vector}) > 0 and forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        f" and exists({vector}, x -> x <> 0)"
    ), F.lit(False))


def matrix(vectors: pd.Series, width: int = 0) -> np.ndarray:
    """The vectors as rows of doubles, shorter ones filled up with zeros."""
    width = max([width, *map(len, vectors)])
    rows = np.zeros((len(vectors), width))
    for i, vector in enumerate(vectors):
        rows[i, : len(vector)] = vector
    return rows


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances of rows to rows. Differences are scaled by powers of two, so squares stay in range."""
    scale = np.ldexp(1.0, np.frexp(np.maximum(np.abs(a).max(axis=1), np.abs(b).max(axis=1)))[1])
    gaps = np.abs(a / scale[:, None] - b / scale[:, None])
    fine = np.ldexp(1.0, np.frexp(gaps.max(axis=1))[1])
    return np.sqrt(((gaps / fine[:, None]) ** 2).sum(axis=1)) * fine * scale


def nearest(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` rows nearest to each query (query_id, vec_id, score), without the rows of the query's own id.

    One matrix product bounds every distance from below and above; only rows that may be among the nearest are
    measured exactly.
    """
    scale = np.ldexp(1.0, np.frexp(max(np.abs(queries).max(), np.abs(rows).max()))[1])
    q, r = queries / scale, rows / scale
    lengths = (q**2).sum(axis=1)[:, None] + (r**2).sum(axis=1)
    squares = lengths - 2 * (q @ r.T)
    error = 1e-13 * rows.shape[1] * lengths + 1e-290
    squares[query_ids[:, None] == ids] = np.inf
    found = []
    last = min(k * np.unique(ids, return_counts=True)[1].max(), len(ids)) - 1  # more than k only where ids repeat
    limit = np.partition(squares + error, last, axis=1)[:, last]
    for i, row in enumerate(squares - error):
        near = np.flatnonzero((row <= limit[i]) & np.isfinite(row))
        scores = distances(np.broadcast_to(queries[i], (len(near), rows.shape[1])), rows[near])
        best = np.lexsort((ids[near], scores))
        best = best[np.sort(np.unique(ids[near[best]], return_index=True)[1])[:k]]
        found.append(pd.DataFrame({"query_id": query_ids[i], "vec_id": ids[near[best]], "score": scores[best]}))
    return pd.concat(found)


class Buckets:
    """The slots of all tables and the reach of a query, fitted to a sample of the vectors."""

    def __init__(self, sample: np.ndarray, count: int, k: int):
        # Slots of two standard deviations tell vectors apart by about one bit each.
        self.directions = round(max(0.0, np.log2(count / BUCKET)))
        random = np.random.default_rng(SEED)
        self.axes = random.normal(size=(sample.shape[1], TABLES * self.directions))
        projected = sample @ self.axes
        self.width = 2 * projected.std(axis=0) + (projected.std(axis=0) == 0)
        self.start = projected.mean(axis=0) + self.width * random.uniform(size=self.width.shape)
        self.reach = self._reach(sample, k) if self.directions else 0.0

    def places(self, rows: np.ndarray) -> np.ndarray:
        """Where rows lie along each direction of each table, in slots."""
        known = min(rows.shape[1], len(self.axes))
        places = (rows[:, :known] @ self.axes[:known] - self.start) / self.width
        return np.clip(places, -1e6, 1e6).reshape(len(rows), TABLES, self.directions)

    def _reach(self, sample: np.ndarray, k: int) -> float:
        """How far queries of the sample go to reach ``REACHED`` of their nearest vectors in any table."""
        places, needed = self.places(sample), []
        for i in range(len(sample)):
            squares = ((sample - sample[i]) ** 2).sum(axis=1)
            squares[i] = np.inf
            near = np.argsort(squares, kind="stable")[:k]
            slots = np.floor(places[near])
            gaps = np.maximum(0, np.maximum(slots - places[i], places[i] - slots - 1))
            needed.append((gaps**2).sum(axis=2).min(axis=1))
        return float(np.quantile(np.concatenate(needed), REACHED)) if needed else 0.0

    def own(self, rows: np.ndarray) -> np.ndarray:
        """The bucket of each row in each table."""
        return self._names(np.floor(self.places(rows)).astype(np.int64))

    def visited(self, place: np.ndarray) -> np.ndarray:
        """The buckets of one table within reach of a query, in estimated success order."""
        slots, cost = np.empty((1, 0), np.int64), np.zeros(1)
        widest = int(np.ceil(np.sqrt(self.reach))) + 1
        for at in place:
            near = int(np.floor(at)) + np.arange(-widest, widest + 1)
            gaps = np.maximum(0, np.maximum(near - at, at - near - 1)) ** 2
            total = cost[:, None] + gaps
            left, right = np.nonzero(total <= self.reach)
            slots, cost = np.column_stack([slots[left], near[right]]), total[left, right]
        return self._names(slots[np.argsort(cost, kind="stable")])

    @staticmethod
    def _names(slots: np.ndarray) -> np.ndarray:
        """One number for each list of slots. Two buckets that share a number are compared as one."""
        names = np.zeros(slots.shape[:-1], np.uint64)
        for i in range(slots.shape[-1]):
            names = (names ^ slots[..., i].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            names ^= names >> np.uint64(29)
        return names.astype(np.int64)


def compare(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, vec_id, score) of the nearest rows for each group that vectors and queries share."""

    def group(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or vectors.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        rows = matrix(vectors["embedding"], max(map(len, queries["embedding"])))
        ids, found = vectors["vec_id"].to_numpy(), []
        for i in range(0, len(queries), 512):
            some = queries.iloc[i : i + 512]
            found.append(nearest(matrix(some["embedding"], rows.shape[1]), some["vec_id"].to_numpy(), rows, ids, k))
        return pd.concat(found)

    keys = ["number", "bucket", "part"]
    return queries.groupBy(*keys).cogroup(vectors.groupBy(*keys)).applyInPandas(group, "query_id bigint, vec_id bigint, score double")


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of all that was found for each query, each vector once."""
    once = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    best = once.selectExpr("*", "cast(row_number() over (partition by query_id order by score, vec_id) as int) as rank")
    return best.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``k`` nearest other vectors found, by Euclidean distance.

    ``vectors`` has (vec_id, embedding); ``is_query`` says which of its rows are queries. Ranks start at 1, ties go to
    the smaller vec_id. Vectors that are NULL, empty, zero or hold NULL or non-finite components take no part, nor do
    rows without an id; shorter vectors count as if filled up with zeros. Of rows that share a vec_id the nearest
    counts. Queries that found fewer than ``k`` vectors are compared with all of them, so a shorter answer means that
    there are no more vectors.

    Every vector is in one bucket of each table. Buckets of more than ``PART`` vectors are dealt into parts, and
    queries visit all parts, so copies of one vector are many equal groups.
    """
    rows = stored(vectors.where(usable("embedding") & F.col("vec_id").isNotNull()).select("vec_id", "embedding", is_query.alias("is_query")))
    count = rows.count()
    if not count:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toPandas()
    buckets = Buckets(matrix(sample["embedding"]), count, k)

    def own(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names = buckets.own(matrix(batch["embedding"])) if len(batch) else []
            yield batch.assign(buckets=list(names))

    def visited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            places = buckets.places(matrix(batch["embedding"])) if len(batch) else []
            yield batch.assign(buckets=[[buckets.visited(table) for table in query] for query in places])

    hashed = rows.drop("is_query").mapInPandas(own, "vec_id bigint, embedding array<double>, buckets array<bigint>")
    hashed = hashed.select("vec_id", "embedding", F.posexplode("buckets").alias("number", "bucket"))
    large = max(PART, count // 100_000)  # at most 100,000 buckets of a table can be larger
    parts = F.broadcast(
        hashed.groupBy("number", "bucket").count().where(F.col("count") > large)
        .select("number", "bucket", F.ceil(F.col("count") / large).cast("int").alias("parts"))
    )
    parts_of = F.coalesce("parts", F.lit(1))
    dealt = hashed.join(parts, ["number", "bucket"], "left").withColumn("part", F.pmod(F.xxhash64("vec_id"), parts_of).cast("int"))
    probes = (
        rows.where("is_query").drop("is_query")
        .mapInPandas(visited, "vec_id bigint, embedding array<double>, buckets array<array<bigint>>")
        .select("vec_id", "embedding", F.posexplode("buckets").alias("number", "visited"))
        .select("vec_id", "embedding", "number", F.explode("visited").alias("bucket"))
        .join(parts, ["number", "bucket"], "left")
        .withColumn("part", F.explode(F.sequence(F.lit(0), parts_of - 1)))
    )
    found = stored(ranked(compare(dealt.drop("parts"), probes.drop("parts"), k), k))

    # The exact way for queries whose buckets held too few vectors: all rows, in parts.
    complete = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = stored(rows.where("is_query").select("vec_id", "embedding").join(complete, "vec_id", "left_anti"))
    if short.isEmpty():
        return found
    every = -(-count // large)
    whole = [F.lit(0).alias("number"), F.lit(0).alias("bucket")]
    all_rows = rows.select("vec_id", "embedding", *whole, F.pmod(F.xxhash64("vec_id"), F.lit(every)).cast("int").alias("part"))
    asked = short.select("vec_id", "embedding", *whole, F.explode(F.sequence(F.lit(0), F.lit(every - 1))).alias("part"))
    rest = ranked(compare(all_rows, asked, k), k)
    return found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionByName(rest)


def neighbours_of_every_hundredth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, to judge an embedding by."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
