"""Beginnings that conversations share, as a trie over their turns, measured by an Euler tour.

Every distinct beginning of a conversation is a node. The tour enters and leaves each node
once; its arcs form one long linked list. The list is ranked by contraction: in each round
about a quarter of its items are taken out, each remembered with its distance from the item
before it, until one task can rank the rest, and then they are put back. With the arcs in
order, the sum over any subtree is a difference of two prefix sums. No step follows a path turn by
turn or gathers a node's conversations, so depth and popularity of a beginning don't matter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segscope.llm.tables import stored

#: Rows that one task puts in order: turns of a conversation, siblings, or arcs of the tour.
GROUP = 50_000
#: Conversation ids are joined to text in runs of so many.
ID_RUN = 1024


def number_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with ``place``, from 1 on within each ``conv_id``, by turn (null first), role and text.

    Conversations are cut where the range partitions of a global sort end, so one task never has to order
    a very long one.
    """
    order = [F.col(c).asc_nulls_first() for c in ("turn", "role", "text")]
    rows = turns.repartitionByRange(F.col("conv_id"), *order).withColumn("part", F.spark_partition_id())
    rows = stored(rows, "turns")
    sizes = rows.groupBy("conv_id", "part").count()
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    cut = sizes.select("conv_id", "part", F.sum("count").over(earlier).alias("before")).where("before is not null")
    place = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy(*order))
    rows = rows.withColumn("place", place.cast("long")).join(F.broadcast(cut), ["conv_id", "part"], "left")
    return rows.withColumn("place", F.col("place") + F.coalesce("before", F.lit(0))).drop("part", "before")


def _running(values: list[str], group: list[str], place: str, combine) -> list[Column]:
    """Each of ``values`` combined over all rows up to this one within the group."""
    order = Window.partitionBy(*group).orderBy(place).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return [combine(value).over(order).alias(value) for value in values]


def scan(rows: DataFrame, values: list[str], place: str, keys: list[str], combine, join) -> DataFrame:
    """``rows`` with ``values`` combined over all rows up to each one's ``place`` within its ``keys``.

    Places are dense, so runs of them hold ``GROUP`` rows at most: each run is combined by
    itself, and joined with the result of the runs before it.
    """
    rows = rows.withColumn("run", F.expr(f"{place} div {GROUP}"))
    totals = rows.groupBy(*keys, "run").agg(*[combine(value).alias(value) for value in values])
    carried = totals.select(*keys, (F.col("run") + 1).alias("run"), *_running(values, keys, "run", combine))
    carried = carried.select(*keys, "run", *[F.col(value).alias(f"{value}_before") for value in values])
    others = [c for c in rows.columns if c not in values]
    rows = rows.select(*others, *_running(values, [*keys, "run"], place, combine)).join(carried.where("run > 0"), [*keys, "run"], "left")
    return rows.select(*[c for c in others if c != "run"], *[
        join(F.col(value), F.coalesce(f"{value}_before", F.lit(0))).alias(value) for value in values])


def list_ranks(links: DataFrame, one_task: int = GROUP) -> DataFrame:
    """The place of every item of a linked list, from 0: ``item`` and ``place``.

    ``links`` has the distinct longs ``item``, and ``next``, null for the last one. An item whose
    coin shows heads takes out the next one if that shows tails.
    """
    left, rounds = stored(links.select("item", "next", F.lit(1).cast("long").alias("step")), "tour"), []
    while left.count() > one_task:
        def heads(item: str, turn: int = len(rounds)) -> Column:
            return F.xxhash64(F.lit(turn), F.col(item)) % 2 == 0

        takes = heads("item") & ~heads("next") & F.isnotnull("next")
        takers = left.where(takes).select(F.col("next").alias("item"), F.col("item").alias("taker"), F.col("step").alias("distance"))
        tails = stored(left.where(~heads("item")).join(takers, "item", "left"), "tour-tails")
        rounds.append(tails.where("taker is not null").select("item", "taker", "distance"))
        now = tails.select(F.coalesce("taker", "item").alias("item"), "next", (F.col("step") + F.coalesce("distance", F.lit(0))).alias("step"))
        left = stored(left.where(heads("item") & ~takes).unionByName(now), "tour")

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        after = {item: (on, step) for batch in batches for item, on, step in zip(*(c.to_pylist() for c in batch.columns))}
        firsts = after.keys() - {on for on, _ in after.values()}
        item, place, items, places = next(iter(firsts), None), 0, [], []
        while item is not None:
            items.append(item)
            places.append(place)
            item, step = after[item]
            place += step
        yield pa.record_batch([pa.array(items, pa.int64()), pa.array(places, pa.int64())], ["item", "place"])

    ranks = stored(left.coalesce(1).mapInArrow(follow, "item long, place long"), "tour-ranks")
    for taken in reversed(rounds):
        back = taken.join(ranks.withColumnRenamed("item", "taker"), "taker")
        ranks = ranks.union(stored(back.select("item", (F.col("place") + F.col("distance")).alias("place")), "tour-ranks"))
    return ranks


def _tour(nodes: DataFrame, families: DataFrame) -> DataFrame:
    """The Euler tour as links between arcs: 2 * node enters a node, 2 * node + 1 leaves it.

    Siblings follow each other in no special order. Those of a large family are linked in
    parts, and the parts to each other.
    """
    large = families.where(F.col("n_children") > GROUP).select("parent", F.ceil(F.col("n_children") / GROUP).alias("parts"))
    children = nodes.where("parent is not null").select("parent", "node").join(F.broadcast(large), "parent", "left")
    children = children.withColumn("part", F.coalesce(F.pmod(F.xxhash64("node"), F.col("parts")), F.lit(0)))
    order = Window.partitionBy("parent", "part").orderBy("node")
    children = stored(children.select("parent", "part", "parts", "node", F.lead("node").over(order).alias("sibling"),
                                      (F.row_number().over(order) == 1).alias("first")), "siblings")
    parts = Window.partitionBy("parent").orderBy("part")
    joints = children.where("first and parts is not null").select(
        "parent", "part", F.lead("node").over(parts).alias("onward"), (F.row_number().over(parts) == 1).alias("first_part"))
    children = children.join(F.broadcast(joints), ["parent", "part"], "left")
    leave = children.select((F.col("node") * 2 + 1).alias("item"), F.coalesce(
        F.col("sibling") * 2, F.col("onward") * 2, F.col("parent") * 2 + 1).alias("next"))
    enter = children.where(F.col("first") & F.coalesce("first_part", F.lit(True))).select((F.col("parent") * 2).alias("item"), (F.col("node") * 2).alias("next"))
    turn = nodes.where("n_children = 0").select((F.col("node") * 2).alias("item"), (F.col("node") * 2 + 1).alias("next"))
    last = nodes.where("parent is null").select((F.col("node") * 2 + 1).alias("item"), F.lit(None).cast("long").alias("next"))
    return leave.union(enter).union(turn).union(last)


def _id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined conversation ids that end at each node.

    Ids are joined in short runs all over the cluster; one task then reads a node's runs as a stream.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if node == (a, b):
                    sha.update(b",")
                else:
                    done += [(*node, sha.hexdigest())] if node else []
                    node, sha = (a, b), hashlib.sha256()
                sha.update(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema)
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*node, sha.hexdigest())))], schema)

    schema = pa.schema([("key1", pa.int64()), ("key2", pa.int64()), ("ends_sha256", pa.string())])
    runs = ends.groupBy("key1", "key2", F.expr(f"floor(conv_id / {ID_RUN})").alias("run")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    runs = runs.repartition("key1", "key2").sortWithinPartitions("key1", "key2", "run").select("key1", "key2", "ids")
    return runs.mapInArrow(digest, "key1 long, key2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns``, the empty one included.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns are ordered by ``turn`` (null first), then role and text; repeated rows count as
    further turns. Null roles and texts are empty; rows without a ``conv_id`` are left out.
    ``conversations`` can name further conversations (``conv_id``) that may have no turns.
    Without any conversation there are no rows.

    A conversation is a member of each of its beginnings. Returns ``conv_id`` (the smallest
    member), ``depth`` (turns), ``parent_conv_id`` (that of the beginning without the last
    turn), ``n_convs`` (members), ``n_children`` (beginnings with one more turn), ``n_leaves``
    (those below, itself included, that nothing continues), ``saved_tokens`` (UTF-8 bytes that
    need no second pass if every beginning from here on is read once) and ``ends_sha256`` (of the
    ids of the members that end here, ascending and joined by commas).
    """
    turns = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    keys = [F.xxhash64(F.lit(k), "place", "role", "text").alias(f"key{k}") for k in (1, 2)]
    rows = number_turns(turns).select("conv_id", "place", F.octet_length("text").cast("long").alias("size"), *keys)
    rows = stored(rows.withColumns({"own1": F.col("key1"), "own2": F.col("key2")}), "turn-keys")

    everyone = turns.select("conv_id")
    if conversations is not None:
        everyone = everyone.union(conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null"))
    everyone = everyone.distinct().select("conv_id", *[F.lit(0).cast("long").alias(c) for c in ("place", "size", "key1", "key2", "own1", "own2")])
    ends = rows.unionByName(everyone).groupBy("conv_id").agg(F.bit_xor("key1").alias("key1"), F.bit_xor("key2").alias("key2"))

    # A beginning's key is the exclusive or of its turns' hashes, which include their places.
    beginnings = scan(rows, ["key1", "key2"], "place", ["conv_id"], F.bit_xor, lambda a, b: a.bitwiseXOR(b))
    nodes = beginnings.unionByName(everyone).groupBy("key1", "key2").agg(
        F.min("conv_id").alias("conv_id"), F.min("place").alias("depth"), F.count("*").alias("n_convs"), F.min("size").alias("size"),
        F.min("own1").alias("own1"), F.min("own2").alias("own2"))
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")
    parents = nodes.select(F.col("key1").alias("up1"), F.col("key2").alias("up2"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    up = [F.when(F.col("depth") > 0, F.col(f"key{k}").bitwiseXOR(F.col(f"own{k}"))).alias(f"up{k}") for k in (1, 2)]
    linked = stored(nodes.select("*", *up).join(parents, ["up1", "up2"], "left").select(
        "node", "parent", "parent_conv_id", "conv_id", "depth", "n_convs", "key1", "key2", ((F.col("n_convs") - 1) * F.col("size")).alias("saved")), "nodes")
    families = linked.where("parent is not null").groupBy("parent").agg(F.count("*").alias("n_children"))
    counted = linked.join(families.withColumnRenamed("parent", "node"), "node", "left")
    nodes = stored(counted.withColumn("n_children", F.coalesce("n_children", F.lit(0))), "nodes")

    places = list_ranks(_tour(nodes, families)).select("place", F.expr("item div 2").alias("node"), (F.col("item") % 2 == 1).alias("leaves"))
    entering = ~F.col("leaves")
    arcs = places.join(nodes.select("node", "n_children", "saved"), "node").select(
        "node", "leaves", "place", F.when(entering & (F.col("n_children") == 0), 1).otherwise(0).cast("long").alias("n_leaves"),
        F.when(entering, F.col("saved")).otherwise(0).alias("saved_tokens"))
    sums = scan(arcs.withColumns({"own_leaf": F.col("n_leaves"), "own_saved": F.col("saved_tokens")}),
                ["n_leaves", "saved_tokens"], "place", [], F.sum, lambda a, b: a + b)
    below = sums.groupBy("node").agg(*[
        F.sum(F.when(F.col("leaves"), F.col(total)).otherwise(F.col(own) - F.col(total))).alias(total)
        for total, own in (("n_leaves", "own_leaf"), ("saved_tokens", "own_saved"))])
    found = nodes.join(below, "node").join(_id_digests(ends), ["key1", "key2"], "left")
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
