"""Near-duplicate vectors by cosine similarity, compared in quantised tiles.

Vectors with the same label are dealt into tiles; every pair of tiles is one task's work. A tile pair
is first multiplied in 8-bit integers. Each vector's quantisation error has a known length, which
bounds how far the approximate cosine can be off, so only pairs that may reach the threshold are
computed again in double precision and no link is missed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stressline.llm.components import connected_components
from stressline.llm.storage import stored
from stressline.sources.tables import read_table

LEVELS = 127
# Pairs computed in double precision at once.
PAIRS = 100_000


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, the scale of each row and the length of its quantisation error."""
    scale = np.abs(unit).max(axis=1) / LEVELS
    levels = np.rint(unit / scale[:, None]).astype(np.int8)
    return levels, scale, np.linalg.norm(unit - levels * scale[:, None], axis=1)


def possible_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Whether each pair of unit rows may have a cosine of ``threshold`` or more; never false where it has.

    With x = x' + e and y = y' + f, x.y differs from x'.y' by x'.f + e.y' + e.f, which is at most
    |x'||f| + |e||y'| + |e||f|. Products of 8-bit integers are exact in single precision as long as
    their sum stays below 2^24, so longer vectors are multiplied in slices.
    """
    (qa, sa, ea), (qb, sb, eb) = quantised(a), quantised(b)
    product = np.zeros((len(a), len(b)))
    for i in range(0, a.shape[1], 1024):
        product += qa[:, i : i + 1024].astype(np.float32) @ qb[:, i : i + 1024].astype(np.float32).T
    product *= sa[:, None] * sb
    la, lb = 1 + ea, 1 + eb  # a rounded vector is at most that long
    bound = np.outer(la, eb) + np.outer(ea, lb) + np.outer(ea, eb)
    return product + bound + 1e-9 >= threshold


def tile_links(a: np.ndarray, b: np.ndarray, same: bool, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers in ``a`` and in ``b`` of the pairs with a cosine of ``threshold`` or more."""
    norm_a, norm_b = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
    possible = possible_pairs(a / norm_a[:, None], b / norm_b[:, None], threshold)
    if same:
        possible = np.triu(possible, 1)
    left, right = np.nonzero(possible)
    linked = np.zeros(len(left), bool)
    for i in range(0, len(left), PAIRS):
        x, y = left[i : i + PAIRS], right[i : i + PAIRS]
        linked[i : i + PAIRS] = np.einsum("ij,ij->i", a[x], b[y]) / (norm_a[x] * norm_b[y]) >= threshold
    return left[linked], right[linked]


def smallest_reached(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest node that each of ``n`` nodes reaches by the links."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, left, low)
        np.minimum.at(root, right, low)
        root = root[root]
        if np.array_equal(before, root):
            return root


def link_embeddings(vectors: DataFrame, threshold: float = 0.98, tile: int = 2048) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding, label).

    Vectors are linked when their labels are equal and their cosine is at least ``threshold``, and
    share a component when links connect them; its id is its smallest vec_id, whose vector is kept.
    Vectors that are NULL, zero or hold NULL or non-finite components, and vectors without a label,
    have no links; nor have vectors of different lengths with each other. Repeated rows count as
    vectors of their own.

    Equal vectors are compared once and counted by their number. The rest is dealt by hash into
    tiles of about ``tile`` vectors, so a frequent label becomes many equal tasks. A tile pair
    returns a count for each vector and one link for each vector to its local component, never its
    pairs.
    """
    vectors = vectors.select("vec_id", "embedding", "label")
    usable = F.expr(
        "label is not null and embedding is not null and size(embedding) > 0"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        " and exists(embedding, x -> x <> 0)"
    )
    keyed = vectors.withColumn("same", F.when(usable, F.sha2(F.concat_ws("|", F.col("label").cast("string"), F.col("embedding").cast("string")), 256)))
    distinct = stored(
        keyed.where("same is not null").groupBy("same").agg(
            F.min("vec_id").alias("class_id"), F.count("*").alias("copies"), F.first("label").alias("label"),
            F.first(F.col("embedding").cast("array<double>")).alias("embedding"),
        ).withColumn("width", F.size("embedding"))
    )
    tiles = distinct.groupBy("label", "width").agg(F.ceil(F.count("*") / tile).cast("int").alias("tiles"))
    dealt = (
        distinct.join(tiles, ["label", "width"])
        .withColumn("own", F.expr("cast(pmod(xxhash64(class_id), tiles) as int)"))
        .withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)")))
        .select("label", "width", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "class_id", "copies", "embedding")
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("class_id", ignore_index=True)
        same = group["i"][0] == group["j"][0]
        first = np.flatnonzero(group["own"] == group["i"])
        second = first if same else np.flatnonzero(group["own"] == group["j"])
        if not len(first) or not len(second):
            return pd.DataFrame({"class_id": [], "links": [], "root": []}).astype("int64")
        matrix = np.stack(group["embedding"].to_numpy())
        left, right = tile_links(matrix[first], matrix[second], same, threshold)
        left, right = first[left], second[right]
        ids, copies = group["class_id"].to_numpy(), group["copies"].to_numpy()
        links = np.zeros(len(ids), np.int64)
        np.add.at(links, left, copies[right])
        np.add.at(links, right, copies[left])
        root = smallest_reached(len(ids), left, right)
        some = links > 0
        return pd.DataFrame({"class_id": ids[some], "links": links[some], "root": ids[root[some]]})

    found = stored(dealt.groupBy("label", "width", "i", "j").applyInPandas(compare, "class_id bigint, links bigint, root bigint"))
    components = connected_components(found.select(F.col("class_id").alias("a"), F.col("root").alias("b")))
    classes = (
        distinct.select("same", "class_id", "copies")
        .join(found.groupBy("class_id").agg(F.sum("links").alias("links")), "class_id", "left")
        .join(components.withColumnRenamed("node", "class_id"), "class_id", "left")
    )
    result = keyed.select("vec_id", "same").join(classes, "same", "left").select(
        "vec_id",
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "class_id", "vec_id").alias("component_id"),
    )
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's number of near duplicates within its label, and the group it belongs to."""
    return link_embeddings(read_table(spark, tables_dir, "embeddings"))
