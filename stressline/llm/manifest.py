"""Merkle manifests: one digest that stands for a whole dataset, with a proof for every record.

The records of a group (a source, say) are the leaves of a hash tree in which every ``WIDTH`` consecutive
nodes become their parent, and the groups' top nodes are the leaves of one more such tree. Of each tree only
every second level is written. A proof needs the levels in between as well: the nodes below one written node
are gathered, at most ``WIDTH`` squared, and what is missing is hashed again for their proofs alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stressline.llm.storage import stored

WIDTH = 16


def digest(text: Column) -> Column:
    """The SHA-256 of a text's UTF-8 bytes in lowercase hex."""
    return F.sha2(text.cast("binary"), 256)


def record_digest(columns: list[Column]) -> Column:
    """The digest of one record. Each field counts as ``-`` if it is NULL, else as its length in bytes, a colon
    and its value, so that no two different records give the same bytes."""
    fields = [F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")) for c in columns]
    return digest(F.concat(*[F.coalesce(f, F.lit("-")) for f in fields]))


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``position``, from 0 within each ``tree`` in the given order, and the tree's ``nodes``.

    Rows are sorted over all tasks by range, so that a large tree is many tasks' work. Only the counts of each
    task and tree are then summed up.
    """
    rows = stored(rows)  # the range sort reads its input twice
    dealt = stored(
        rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
        .withColumns({"task": F.spark_partition_id(), "place": F.monotonically_increasing_id()})
    )
    counts = dealt.groupBy("tree", "task").agg(F.min("place").alias("first"), F.count("*").alias("here"))
    starts = counts.selectExpr(
        "tree", "task", "first - sum(here) over (partition by tree order by task) + here as shift",
        "sum(here) over (partition by tree) as nodes",
    )
    return dealt.join(starts, ["tree", "task"]).withColumn("position", F.col("place") - F.col("shift")).drop("task", "place", "shift")


def subtrees(level: DataFrame) -> DataFrame:
    """The nodes below each written node of the next level: (tree, position, nodes, members, between).

    ``members`` are the gathered nodes in order, ``between`` the digests of the level that is not written.
    """
    values = [c for c in level.columns if c not in ("tree", "nodes", "position")]
    gathered = level.groupBy("tree", F.expr(f"position div {WIDTH * WIDTH}").alias("parent")).agg(
        F.first("nodes").alias("nodes"), F.sort_array(F.collect_list(F.struct("position", *values))).alias("members")
    )
    runs = F.sequence(F.lit(0), F.expr(f"(size(members) - 1) div {WIDTH}"))
    members = lambda run: F.array_join(F.slice("members.digest", run * WIDTH + 1, WIDTH), "")
    return gathered.withColumnRenamed("parent", "position").withColumn("between", F.transform(runs, lambda run: digest(members(run))))


def next_level(level: DataFrame) -> DataFrame:
    """The written level above ``level``. A tree that has come down to one node keeps it."""
    top = (
        F.when(F.col("nodes") == 1, F.col("members.digest")[0])
        .when(F.col("nodes") <= WIDTH, F.col("between")[0])
        .otherwise(digest(F.array_join("between", "")))
    )
    return subtrees(level).select("tree", "position", F.expr(f"ceil(nodes / {WIDTH * WIDTH})").alias("nodes"), top.alias("digest"))


def written_levels(leaves: DataFrame) -> list[DataFrame]:
    """The written levels of all trees: the leaves first, last the level where every tree has one node."""
    levels = [stored(leaves)]
    while len(levels) == 1 or (levels[-1].agg(F.max("nodes")).first()[0] or 0) > 1:
        levels.append(stored(next_level(levels[-1].select("tree", "position", "nodes", "digest"))))
    return levels


def siblings(digests: Column, place: Column) -> Column:
    """The other digests of the run that holds ``place``: joined, those to its left and those to its right."""
    before = place % WIDTH
    return F.struct(
        F.array_join(F.slice(digests, place - before + 1, before), "").alias("left"),
        F.array_join(F.slice(digests, place + 2, WIDTH - 1 - before), "").alias("right"),
    )


def with_proofs(level: DataFrame, above: DataFrame) -> DataFrame:
    """Each node of ``level`` with ``proof``, its siblings from its own level to the root.

    ``above`` holds the proofs of the next written level; its other columns pass to all nodes below.
    """
    passed = [c for c in above.columns if c not in ("tree", "position", "digest", "proof")]
    joined = subtrees(level).join(above.drop("digest"), ["tree", "position"])

    def below(member: Column, place: Column) -> Column:
        steps = F.array(siblings(F.col("members.digest"), place), siblings(F.col("between"), F.floor(place / WIDTH).cast("int")))
        needed = F.when(F.col("nodes") == 1, 0).when(F.col("nodes") <= WIDTH, 1).otherwise(2)
        return F.struct(member.alias("member"), F.concat(F.slice(steps, 1, needed), F.col("proof")).alias("proof"))

    return joined.select("tree", *passed, F.inline(F.transform("members", below))).select("tree", "member.*", "proof", *passed)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest gives with the siblings of ``proof``."""
    return F.aggregate(proof, leaf, lambda node, step: digest(F.concat(step["left"], node, step["right"])))


def prove_records(records: DataFrame) -> DataFrame:
    """``records`` (source, doc_id, digest and further columns) with ``subroot``, ``root`` and ``proof``.

    ``digest`` is the record's leaf (see ``record_digest``). The leaves of a source ascend by doc_id, NULL first,
    and equal ids by their digests; sources ascend likewise. ``subroot`` is the top node of the source, ``root``
    that of all sources. ``proof`` lists, for each level from the leaf to the root, the joined digests of the
    siblings to the left and to the right, so ``folded(digest, proof)`` is the root exactly if the record is the
    one that the manifest was made of. Repeated rows are leaves of their own; an empty table gives no rows.
    Further columns named tree, nodes, position, proof, subroot, root, task, place, first, here, shift, member,
    members, between or parent must be renamed before.
    """
    # Keeps the order of sources, NULL first, in a column without NULLs.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("-"))
    levels = written_levels(numbered(records.withColumn("tree", tree), ["doc_id", "digest"]))
    sources = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), "digest")
    upper = written_levels(numbered(sources, ["source_tree"]))
    no_steps = F.array().cast("array<struct<left: string, right: string>>")
    proofs = upper[-1].select("tree", "position", F.col("digest").alias("root"), no_steps.alias("proof"))
    for level in reversed(upper[:-1]):
        proofs = with_proofs(level, proofs)
    proofs = proofs.select(F.col("source_tree").alias("tree"), F.lit(0).cast("bigint").alias("position"), F.col("digest").alias("subroot"), "root", "proof")
    for level in reversed(levels[:-1]):
        proofs = with_proofs(level, proofs)
    return proofs.select(*records.columns, "subroot", "root", "proof")
