"""Shards of equal document counts that keep linked documents together.

Balanced label propagation: documents start in shards by hash.  In each round, joins tell
linked documents which shard most of their neighbours are in, and a group moves there as far
as the shard's quota allows.  Documents are linked by membership in groups, not by pairs.
Large groups, of which there can only be few, get their places beforehand: each in one shard
where it fits, else in as few as have the room.  At the end, shards over their quota hand on
what ranks last in them, unlinked documents first and large groups never, so that sizes differ
by one at most and few links are cut.

Null and empty texts are ordinary texts of size 1 and are equal to each other only if both
are null or both empty.  Repeated rows are separate documents of one group.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import table

SHARDS, ROUNDS = 16, 4
# Groups of more than this share of a shard are large.
LARGE = 1 / 8
# Ranks are counted in this many parts of each shard or large group.
RANK_PARTS = 512


def chance(*columns: Column | str) -> Column:
    """A number from 0 to 1 by hash."""
    return F.pmod(F.xxhash64(*columns), F.lit(1_000_003)) / 1_000_003


def per_shard(values: list[float]) -> Column:
    return F.get(F.array(*map(F.lit, values)), F.col("wish"))


def propagate(members: DataFrame, sizes: list[int], quota: float, turn: int) -> DataFrame:
    """One round: groups move to the shard that holds most of them, within quotas."""
    counts = members.groupBy("part", "shard").agg(F.count("*").alias("n"))
    wishes = counts.groupBy("part").agg(
        F.max_by("shard", F.struct("n", F.xxhash64("part", "shard"))).alias("wish"), F.sum("n").alias("total"), F.max("n").alias("most"))
    # At most one row for each shard.
    demand = {r.wish: r.n for r in wishes.groupBy("wish").agg(F.sum(F.col("total") - F.col("most")).alias("n")).collect()}
    leaving = {r.shard: r.n for r in members.join(wishes, "part").where("shard != wish").groupBy("shard").agg(
        F.count("*").alias("n")).collect()}
    room = [min(1.0, max(0.0, quota - size + leaving.get(i, 0)) / max(demand.get(i, 0), 1)) for i, size in enumerate(sizes)]
    return members.join(wishes.select("part", "wish"), "part").withColumn(
        "shard", F.when(chance("part", F.lit(turn)) <= per_shard(room), F.col("wish")).otherwise(F.col("shard"))).drop("wish")


def quotas(total: int, shards: int) -> list[int]:
    return [total // shards + (i < total % shards) for i in range(shards)]


def pack(groups: list[tuple[int, int]], room: list[int]) -> list[tuple[int, int, int, int]]:
    """Group, first and end rank, and shard for groups of given sizes; takes their ``room``."""
    places = []
    for group, size in sorted(groups, key=lambda g: (-g[1], g[0])):
        start = 0
        while start < size:
            fits = [i for i, free in enumerate(room) if free >= size - start]
            shard = min(fits, key=room.__getitem__) if fits else room.index(max(room))
            end = min(size, start + room[shard])
            places.append((group, start, end, shard))
            room[shard] -= end - start
            start = end
    return places


def hashed(column: str, above: int = 0) -> Column:
    return (above * RANK_PARTS + F.pmod(F.xxhash64(column), F.lit(RANK_PARTS))).cast("int")


def ranked(rows: DataFrame, key: str, piece: Column) -> DataFrame:
    """Adds each row's ``rank`` within its key from 0, in the order of pieces."""
    rows = rows.withColumn("piece", piece)
    before = Window.partitionBy(key).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(key, "piece").agg(F.count("*").alias("n")).select(
        key, "piece", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(sizes), [key, "piece"]).withColumn("rank", F.col("before") - 1 + F.row_number().over(
        Window.partitionBy(key, "piece").orderBy("part", "node"))).drop("piece", "before")


def start(nodes: DataFrame, total: int, shards: int) -> DataFrame:
    """First shards: large groups are ``fixed`` in theirs, the others fill what is left by hash."""
    large = [tuple(r) for r in nodes.where("part IS NOT NULL").groupBy("part").agg(F.count("*").alias("n")).where(
        F.col("n") > LARGE * total / shards).collect()]
    room = quotas(total, shards)
    places = nodes.sparkSession.createDataFrame(pack(large, room), "part long, start long, end long, shard int")
    ends = F.array(*(F.lit(end / max(1, sum(room))) for end in accumulate(room)))
    others = nodes.join(F.broadcast(places), "part", "left_anti").withColumns({
        "shard": F.size(F.filter(ends, lambda end: end <= chance("node"))), "fixed": F.lit(False)})
    if not large:
        return others
    members = ranked(nodes.join(F.broadcast(places), "part", "left_semi"), "part", hashed("node"))
    return others.unionByName(members.join(F.broadcast(places), "part").where("rank >= start AND rank < end").drop(
        "rank", "start", "end").withColumn("fixed", F.lit(True)))


def balanced_shards(nodes: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """``nodes`` with a ``shard`` from 0 and a ``slot`` that counts its documents from 0.

    Nodes with an equal ``part`` are linked, null ones with none; ``node`` must be unique.
    """
    nodes = nodes.checkpoint()
    total = nodes.count()
    placed = start(nodes, total, shards).checkpoint()
    moves = F.col("part").isNotNull() & ~F.col("fixed")
    for turn in range(rounds):
        # Unlinked documents give way in the end, so only linked ones use up a quota.
        counts = {r.shard: r["count"] for r in placed.where("part IS NOT NULL").groupBy("shard").count().collect()}
        moved = propagate(placed.where(moves), [counts.get(i, 0) for i in range(shards)], total / shards, turn)
        placed = moved.unionByName(placed.where(~moves)).checkpoint()
    return settle(placed, total, shards)


def settle(placed: DataFrame, total: int, shards: int) -> DataFrame:
    """Rank the documents of each shard and hand on those beyond its quota."""
    # Large groups rank first, then other linked documents, those of a group together.
    places = ranked(placed, "shard", F.when(F.col("fixed"), hashed("node")).when(
        F.col("part").isNotNull(), hashed("part", 1)).otherwise(hashed("node", 2)))
    counts = {r.shard: r["count"] for r in placed.groupBy("shard").count().collect()}
    held = [counts.get(i, 0) for i in range(shards)]
    quota = quotas(total, shards)
    # Overflowing documents are numbered across shards and fill the free slots in that order.
    over = [0, *accumulate(max(0, h - q) for h, q in zip(held, quota, strict=True))]
    free = [0, *accumulate(max(0, q - h) for h, q in zip(held, quota, strict=True))]
    pick = lambda values: F.get(F.array(*(F.lit(v).cast("long") for v in values)), F.col("shard"))
    number = F.col("rank") - pick(quota) + pick(over[:-1])
    target, slot = F.lit(None).cast("int"), F.lit(None).cast("long")
    for i in range(shards):
        inside = (number >= free[i]) & (number < free[i + 1])
        target = F.when(inside, F.lit(i)).otherwise(target)
        slot = F.when(inside, number - free[i] + held[i]).otherwise(slot)
    stays = F.col("rank") < pick(quota)
    return places.withColumns({"slot": F.when(stays, F.col("rank")).otherwise(slot).cast("long"),
                               "shard": F.when(stays, F.col("shard")).otherwise(target)}).drop("fixed", "rank")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id``, text size and checksum, and the document's place; equal texts are linked."""
    text = F.col("text").cast("string")
    nodes = docs.select(F.col("doc_id").cast("long"), (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
                        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
                        F.unhex(F.sha2(F.coalesce(text, F.lit("null")), 256)).alias("same"), text.isNull().alias("none"),
                        F.monotonically_increasing_id().alias("node")).checkpoint()
    # Grouped by more than the join needs, so that it shuffles both sides and Spark can split a common text.
    groups = nodes.groupBy("same", "none", "size").agg(
        F.count("*").alias("n"), F.min("node").alias("group")).where("n > 1").drop("size")
    linked = nodes.join(groups, ["same", "none"], "left").withColumnRenamed("group", "part")
    return balanced_shards(linked.drop("same", "none", "n"), shards).select(
        "doc_id", "size", "text_crc32", "shard", "slot")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document under the law that row counts differ by one at most."""
    return shard_documents(table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
