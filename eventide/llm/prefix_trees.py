"""The tree of all beginnings that conversations share, with what sharing them saves.

Conversations are put in order by their turns, so those that begin alike stand together, and cut into
shards. Within a shard, turns are numbered by a dictionary and the conversations inserted, middle ones
first, in a ternary search tree, whose nodes are the distinct beginnings. A beginning can go on in the
next shard only if it begins the first or last conversation of its own; these few are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventide.sources.tables_io import materialize

SHARD_TURNS = 200_000    # turns from which a shard is full, and conversations likewise
ENDS_TOGETHER = 50_000   # ids written as one text
TIE_CHARS = 100          # characters of a text that order turns with the same number

COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string, key binary, parent_key binary")
SHARD = (f"shard long, node struct<{NODE}>, ends struct<key binary, part long, ids string>, "
         "edge struct<first array<binary>, sizes array<long>, last array<binary>>")
NO_ENDS = hashlib.sha256(b"").hexdigest()


def as_sequences(conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns`` in order, each as a checksum of role and text (``code``)
    and the bytes of its text (``size``).

    Turns are ordered by ``turn``, null first; equal ones by role, then by their text's first characters
    and checksum. A null role or text counts as empty; rows without a conversation id are left out. All
    turns of one conversation meet in one task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(
        "turn", role.alias("role"), F.left(text, F.lit(TIE_CHARS)).alias("start"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))).alias("code"),
        F.octet_length(text).cast("long").alias("size"),
    )
    grouped = conversations.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("t"))
    return grouped.select("conv_id", F.transform("t", lambda t: F.struct(t["code"].alias("code"), t["size"].alias("size"))).alias("turns"))


class Tree:
    """A ternary search tree over sequences of numbers. Node 0 is the empty beginning; every node comes
    after the one it extends. ``below`` and ``above`` lead to its siblings, ``inner`` to what extends it."""

    def __init__(self):
        self.word, self.up, self.depth = [-1], [-1], [0]
        self.below, self.above, self.inner = [-1], [-1], [-1]
        self.n, self.first, self.ends = [0], [None], {}

    def insert(self, words: list[int], n: int, first: int, ends: tuple[int, int]) -> int:
        """Add ``n`` members with these words, of which ``first`` has the smallest id; returns their node."""
        word, below, above, inner = self.word, self.below, self.above, self.inner
        at = 0
        self._count(0, n, first)
        for w in words:
            links, came, node = inner, at, inner[at]
            while node >= 0 and word[node] != w:
                links = below if w < word[node] else above
                came, node = node, links[node]
            if node < 0:
                node = links[came] = len(word)
                for values, value in ((word, w), (self.up, at), (self.depth, self.depth[at] + 1), (below, -1), (above, -1),
                                      (inner, -1), (self.n, 0), (self.first, None)):
                    values.append(value)
            at = node
            self._count(at, n, first)
        self.ends[at] = ends
        return at

    def _count(self, node: int, n: int, first: int) -> None:
        self.n[node] += n
        if self.first[node] is None or first < self.first[node]:
            self.first[node] = first

    def totals(self, sizes: list[int]) -> tuple[list[int], list[int], list[int]]:
        """Children, leaves and saved bytes of every node; ``sizes`` are the bytes of each word."""
        children, leaves, saved = ([0] * len(self.word) for _ in range(3))
        for node in range(len(self.word) - 1, -1, -1):
            leaves[node] = leaves[node] or 1
            if node:
                saved[node] += (self.n[node] - 1) * sizes[self.word[node]]
                up = self.up[node]
                children[up] += 1
                leaves[up] += leaves[node]
                saved[up] += saved[node]
        return children, leaves, saved

    def spine(self, node: int) -> list[int]:
        """The nodes from the first one to ``node``."""
        nodes = [node]
        while nodes[-1]:
            nodes.append(self.up[nodes[-1]])
        return nodes[::-1]


def middle_first(n: int) -> Iterator[int]:
    """0 to n - 1, the middle of each range before its halves."""
    ranges = [(0, n)]
    while ranges:
        start, end = ranges.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            ranges += [(middle + 1, end), (start, middle)]


def shard_rows(table: pa.Table, ends_together: int) -> Iterator[tuple[str, list[dict]]]:
    """Nodes, ends and edge of one shard: conversations in order, with columns id, codes and sizes."""
    ids = table.column("id").to_pylist()
    codes = table.column("codes").combine_chunks()
    bounds = (codes.offsets.to_numpy() - codes.offsets[0].as_py()).tolist()
    flat = np.array(codes.flatten().to_pylist(), "S16")
    names, first_at, numbers = np.unique(flat, return_index=True, return_inverse=True)
    sizes = np.array(table.column("sizes").combine_chunks().flatten(), np.int64)[first_at].tolist()
    numbers = numbers.tolist()
    words = [numbers[a:b] for a, b in zip(bounds, bounds[1:])]
    starts = [i for i in range(len(ids)) if not i or words[i] != words[i - 1]]   # copies stand together

    tree, ended = Tree(), {}
    for i in middle_first(len(starts)):
        start, end = starts[i], starts[i + 1] if i + 1 < len(starts) else len(ids)
        ended[i] = tree.insert(words[start], end - start, ids[start], (start, end))
    children, leaves, saved = tree.totals(sizes)

    keys: dict[int, bytes] = {}   # of the nodes that other shards may have too
    spines = [tree.spine(ended[i]) for i in (0, len(starts) - 1)]
    for spine in spines:
        key = hashlib.md5()
        for node in spine:
            if node:
                key.update(names[tree.word[node]].ljust(16, b"\0"))
            keys[node] = key.copy().digest()

    nodes, ends = [], []
    for node, up in enumerate(tree.up):
        start, end = tree.ends.get(node, (0, 0))
        row = {"conv_id": tree.first[node], "depth": tree.depth[node], "n_convs": tree.n[node], "n_children": children[node],
               "n_leaves": leaves[node], "saved_tokens": saved[node], "key": keys.get(node), "parent_key": keys.get(up)}
        if node in keys:
            ends += [{"key": keys[node], "part": i, "ids": ",".join(map(str, ids[i:min(i + ends_together, end)]))}
                     for i in range(start, end, ends_together)]
        else:
            row["ends_sha256"] = hashlib.sha256(",".join(map(str, ids[start:end])).encode()).hexdigest()
            row["parent_conv_id"] = None if up in keys else tree.first[up]
        nodes.append(row)
    yield "node", nodes
    yield "ends", ends
    first, last = ([keys[node] for node in spine] for spine in spines)
    yield "edge", [{"first": first, "sizes": [sizes[tree.word[node]] if node else 0 for node in spines[0]], "last": last}]


def _builder(types: pa.Schema, full: int, ends_together: int):
    """The function that turns a partition of ordered conversations into the rows of its shards."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, turns, count = TaskContext.get().partitionId() << 32, [], 0, 0

        def rows() -> Iterator[pa.RecordBatch]:
            for name, found in shard_rows(pa.Table.from_batches(held), ends_together):
                for i in range(0, len(found), 50_000):
                    part = pa.array(found[i:i + 50_000], types.field(name).type)
                    values = {"shard": pa.array(np.full(len(part), shard)), name: part}
                    yield pa.RecordBatch.from_arrays([values.get(f.name, pa.nulls(len(part), f.type)) for f in types], schema=types)

        for batch in batches:
            ends = batch.column("codes").offsets.to_numpy()
            at = 0
            while at < batch.num_rows:
                # Up to the row that fills the shard, by turns or by conversations.
                room = int(np.searchsorted(ends[at + 1:], ends[at] + full - turns)) + 1
                end = min(batch.num_rows, at + room, at + full - count)
                held.append(batch.slice(at, end - at))
                turns, count, at = turns + int(ends[end] - ends[at]), count + end - at, end
                if turns >= full or count >= full:
                    yield from rows()
                    shard, held, turns, count = shard + 1, [], 0, 0
        if held:
            yield from rows()

    return build


def _join_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Checksum of the ids of each key, whose parts come in order."""
    key, checksum = None, hashlib.sha256()
    for batch in batches:
        done = []
        for row in batch.select(["key", "ids"]).to_pylist():
            if row["key"] != key:
                if key is not None:
                    done.append((key, checksum.hexdigest()))
                key, checksum = row["key"], hashlib.sha256()
            else:
                checksum.update(b",")
            checksum.update(row["ids"].encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], names=["key", "ends_sha256"])
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([checksum.hexdigest()])], names=["key", "ends_sha256"])


def prefix_tree(sequences: DataFrame, shard_turns: int = SHARD_TURNS, ends_together: int = ENDS_TOGETHER) -> DataFrame:
    """Every distinct beginning of the given conversations, from the empty one on.

    ``sequences`` has one row per ``conv_id`` (a long, not null) with its ``turns``, as
    :func:`as_sequences` gives them; conversations may have none. Returns per node its smallest
    member, depth, its parent's smallest member, members, children, leaves, the bytes that keeping
    each shared turn once saves in all below it, and the checksum of the ids that end there. Without
    conversations there is no node.
    """
    turns = F.coalesce("turns", F.array())
    ordered = sequences.select(F.col("conv_id").alias("id"), turns["code"].alias("codes"), turns["size"].alias("sizes"))
    ordered = ordered.repartitionByRange("codes", "id").sortWithinPartitions("codes", "id")
    schema = StructType.fromDDL(SHARD)
    build = _builder(to_arrow_schema(schema), shard_turns, ends_together)
    stored = materialize(ordered.mapInArrow(build, schema), "prefix-tree")

    nodes = stored.where("node IS NOT NULL").select("node.*")
    # One row per shard, compared with the shard before it. What both have was counted in both: a child
    # and the bytes kept once; and a conversation that ends the earlier shard is no leaf of its own there.
    edges = stored.where("edge IS NOT NULL").select("shard", "edge.*")
    edges = edges.withColumn("before", F.lag("last").over(Window.orderBy("shard"))).where("before IS NOT NULL")
    edges = edges.withColumn("shared", F.size(F.array_intersect("first", "before")))
    both = edges.select("*", F.posexplode(F.slice("first", F.lit(1), F.col("shared"))).alias("at", "key"))
    twice = both.select(
        "key", F.lit(0).cast("long").alias("n_convs"), (-(F.col("at") + 1 < F.col("shared")).cast("long")).alias("n_children"),
        (-(F.size("before") == F.col("shared")).cast("long")).alias("n_leaves"),
        F.aggregate(F.slice("sizes", F.col("at") + 1, F.col("shared") - F.col("at")), F.lit(0).cast("long"), lambda a, b: a + b).alias("saved_tokens"),
    )
    merged = nodes.where("key IS NOT NULL").unionByName(twice, allowMissingColumns=True).groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_key").alias("parent_key"),
        *[F.sum(c).alias(c) for c in COUNTS],
    )
    ends = stored.where("ends IS NOT NULL").select("shard", "ends.*").repartition("key").sortWithinPartitions("key", "shard", "part")
    merged = merged.join(ends.mapInArrow(_join_ends, "key binary, ends_sha256 string"), "key", "left")
    merged = merged.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))

    result = ["conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256"]
    every = nodes.where("key IS NULL").unionByName(merged, allowMissingColumns=True)
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    under = every.where("parent_key IS NOT NULL").join(parents, "parent_key").withColumn("parent_conv_id", F.col("parent"))
    return every.where("parent_key IS NULL").select(result).unionByName(under.select(result))
