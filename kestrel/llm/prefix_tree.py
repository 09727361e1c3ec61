"""Conversations that begin alike, as a tree of shared beginnings.

A node is a sequence of first turns; its members are the conversations that begin with it.  The
tree shows which prompts branch most, and how many words a trainer saves by encoding each shared
beginning once.

Equal conversations are counted first, so a template used by millions is one row.  The different
ones are then sorted into shards by their turns, and each shard becomes a double-array trie over
its numbered turns.  Only the nodes on a shard's first and last path can go on in a neighbouring
shard; their counts are merged from all shards at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.session import scratch_path

# Turns in a shard, give or take a batch.
SHARD_TURNS = 1 << 20
FREE, ROOT_SLOT = -1, -2
ROOT = bytes(16)
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_words"]
NODE = "key binary, parent_key binary, shared boolean, depth long, words long, conv_id long, parent_conv_id long, " + ", ".join(f"{c} long" for c in COUNTS)


def turn_paths(turns: DataFrame) -> DataFrame:
    """Each conversation as the list of its turns: conv_id, path.

    Takes conv_id, turn, role and text.  Turns are ordered by ``turn``, null first, ties by role and
    a hash of the text; null roles and texts count as empty.  A path's entry is a 16-byte key of role
    and text, and the text's words, so texts never move.  One conversation's entries must fit in a
    task.  Rows without conv_id are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    entry = F.struct(F.col("turn"), role.alias("role"), key.alias("key"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    lists = turns.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    return lists.select("conv_id", F.transform("entries", lambda e: F.struct(e["key"].alias("key"), e["words"].alias("words"))).alias("path"))


def end_key(path: str) -> Column:
    """The key of the node where a path ends."""
    return F.aggregate(path, F.lit(ROOT), lambda node, turn: F.unhex(F.md5(F.concat(node, turn["key"]))))


class DoubleArray:
    """A trie in two arrays: the child of slot s by turn t lies at ``base[s] + t`` if ``check`` there is s."""

    def __init__(self):
        self.base, self.check = np.zeros(1024, np.int64), np.full(1024, FREE, np.int64)
        self.check[0] = ROOT_SLOT
        self.first = 1  # no free slot before it

    def add(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Give childless slots their children; pairs come sorted and once each."""
        starts = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        sizes = np.diff(np.append(starts, len(parents)))
        for k in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
            some = turns[starts[k] : starts[k] + sizes[k]]
            parent = parents[starts[k]]
            self.base[parent] = self._fit(some - some[0]) - some[0]
            self.check[self.base[parent] + some] = parent
        only = starts[sizes == 1]
        slots = self._free(len(only))
        self.base[parents[only]] = slots - turns[only]
        self.check[slots] = parents[only]

    def step(self, slots: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The children of slots by turns; -1 where there is none."""
        to = self.base[slots] + turns
        inside = (to >= 0) & (to < len(self.check))
        return np.where(inside & (self.check[np.where(inside, to, 0)] == slots), to, -1)

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, FREE, np.int64))

    def _fit(self, spread: np.ndarray) -> int:
        """The first slot from which all the distances in ``spread`` lead to free slots."""
        start, window = self.first, max(1, (1 << 16) // len(spread))
        while True:
            self._grow(start + window + int(spread[-1]) + 1)
            slots = start + np.flatnonzero(self.check[start : start + window] == FREE)
            fits = (self.check[slots[:, None] + spread] == FREE).all(axis=1)
            if fits.any():
                return int(slots[fits.argmax()])
            start += window

    def _free(self, count: int) -> np.ndarray:
        """The first free slots."""
        window = 2 * count
        while True:
            self._grow(self.first + window)
            slots = self.first + np.flatnonzero(self.check[self.first : self.first + window] == FREE)[:count]
            if len(slots) == count:
                self.first = int(slots[-1]) + 1 if count else self.first
                return slots
            window *= 2


def add_up(slots: np.ndarray, parents: np.ndarray, words: np.ndarray, n: dict[str, np.ndarray]) -> None:
    """Finish nodes of one depth, whose children are finished, and add them to their parents."""
    n["n_leaves"][slots[n["n_children"][slots] == 0]] = 1
    n["saved_words"][slots] += (n["n_convs"][slots] - 1) * words
    np.add.at(n["n_children"], parents, 1)
    for name in ("n_leaves", "saved_words"):
        np.add.at(n[name], parents, n[name][slots])


def shard_nodes(shard: pa.Table) -> pa.RecordBatch:
    """All nodes of sorted paths.  Those on the first and last path are marked ``shared``; their counts leave out each other."""
    path = shard["path"].combine_chunks()
    starts, sizes = path.offsets.to_numpy()[:-1], path.value_lengths().to_numpy()
    starts = starts - path.offsets[0].as_py()
    entries = path.flatten()
    numbered = entries.field("key").dictionary_encode()
    turns, keys = numbered.indices.to_numpy().astype(np.int64), numbered.dictionary.to_pylist()
    words = np.zeros(len(keys), np.int64)
    words[turns] = entries.field("words").to_numpy()

    trie, levels = DoubleArray(), []
    at, active, depth = np.zeros(len(path), np.int64), np.flatnonzero(sizes), 0
    while len(active):
        by = turns[starts[active] + depth]
        pairs = np.unique(at[active] * len(keys) + by)
        parents, new = pairs // len(keys), pairs % len(keys)
        trie.add(parents, new)
        levels.append((trie.step(parents, new), parents, new))
        at[active] = trie.step(at[active], by)
        depth += 1
        active = active[sizes[active] > depth]

    room = len(trie.check)
    n = {c: np.zeros(room, np.int64) for c in COUNTS}
    least, shared, node_keys = np.full(room, np.iinfo(np.int64).max), np.zeros(room, bool), np.zeros(room, object)
    copies, conv = shard["copies"].to_numpy(), shard["conv_id"].to_numpy()
    at, active = np.zeros(len(path), np.int64), np.arange(len(path))
    node_keys[0] = ROOT
    for depth in range(len(levels) + 1):
        if depth:
            active = active[sizes[active] >= depth]
            at[active] = trie.step(at[active], turns[starts[active] + depth - 1])
            slots, parents, by = levels[depth - 1]
            node_keys[slots] = [md5(node_keys[p] + keys[t]).digest() for p, t in zip(parents.tolist(), by.tolist())]
        np.add.at(n["n_convs"], at[active], copies[active])
        np.minimum.at(least, at[active], conv[active])
        shared[at[active[(active == 0) | (active == len(path) - 1)]]] = True
    for slots, parents, by in reversed(levels):
        own = ~shared[slots]
        add_up(slots[own], parents[own], words[by[own]], n)

    slots, parents, by = (np.concatenate(x) for x in zip(*levels)) if levels else (np.zeros(0, np.int64),) * 3
    slots, parents = np.append(0, slots), np.append(0, parents)
    depths = np.repeat(np.arange(len(levels) + 1), [1, *(len(level[0]) for level in levels)])
    whole = ~shared[parents]  # the parent's smallest member is known here
    return pa.RecordBatch.from_pydict({
        "key": pa.array(node_keys[slots], pa.binary()), "parent_key": pa.array(node_keys[parents], pa.binary(), mask=whole | (depths == 0)), "shared": pa.array(shared[slots]),
        "depth": pa.array(depths), "words": pa.array(np.append(0, words[by])), "conv_id": pa.array(least[slots]),
        "parent_conv_id": pa.array(least[parents], mask=~whole), **{c: pa.array(n[c][slots]) for c in COUNTS}})


def merge_shared(rows: pa.Table) -> pa.RecordBatch:
    """One row for each shared node from the rows of all shards, with whole counts."""
    sums = rows.group_by(["key", "parent_key", "depth", "words"]).aggregate([("conv_id", "min"), *((c, "sum") for c in COUNTS)]).sort_by("depth").combine_chunks()
    n = {c: sums[f"{c}_sum"].to_numpy().copy() for c in COUNTS}
    depths, words, conv = (sums[c].to_numpy() for c in ("depth", "words", "conv_id_min"))
    parent = pc.fill_null(pc.index_in(sums["parent_key"], sums["key"].combine_chunks()), 0).to_numpy().astype(np.int64)
    cuts = np.searchsorted(depths, np.arange(1, depths[-1] + 2))
    for a, b in zip(cuts[:-1][::-1].tolist(), cuts[1:][::-1].tolist()):
        add_up(np.arange(a, b), parent[a:b], words[a:b], n)
    n["n_leaves"][0] += n["n_children"][0] == 0
    return pa.RecordBatch.from_pydict({
        "key": sums["key"].chunk(0), "parent_key": sums["parent_key"].chunk(0), "shared": pa.array(np.ones(len(conv), bool)), "depth": pa.array(depths), "words": pa.array(words),
        "conv_id": pa.array(conv), "parent_conv_id": pa.array(conv[parent], mask=depths == 0), **{c: pa.array(x) for c, x in n.items()}})


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(pc.sum(pc.list_value_length(b["path"])).as_py() for b in held) >= SHARD_TURNS:
            yield shard_nodes(pa.Table.from_batches(held))
            held = []
    if held:
        yield shard_nodes(pa.Table.from_batches(held))


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if held := [b for b in batches if b.num_rows]:
        yield merge_shared(pa.Table.from_batches(held))


def prefix_nodes(paths: DataFrame) -> DataFrame:
    """The tree of shared beginnings of ``paths`` (conv_id, path), one row for each node.

    key (see ``end_key``), conv_id (smallest member), depth in turns, parent_conv_id (null for the
    root), n_convs, n_children, n_leaves (childless nodes in the subtree, itself included) and
    saved_words: for each node of the subtree, its last text's words for every member but one.
    Every conversation belongs to the root, also one without turns; repeated rows count each.
    An empty table has no node.
    """
    spark = paths.sparkSession
    different = paths.groupBy("path").agg(F.count(F.lit(1)).alias("copies"), F.min("conv_id").alias("conv_id"))
    found, merged = scratch_path(spark, "prefixes"), scratch_path(spark, "shared-prefixes")
    different.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(_shards, NODE).write.parquet(found)
    nodes = spark.read.schema(NODE).parquet(found)
    # Two paths for each shard at most, so one task can hold them.
    nodes.where("shared").coalesce(1).mapInArrow(_merged, NODE).write.parquet(merged)
    shared = spark.read.schema(NODE).parquet(merged)
    own = nodes.where("NOT shared")
    under_shared = own.where("parent_key IS NOT NULL").drop("parent_conv_id").join(
        shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id")), on="parent_key")
    everything = own.where("parent_key IS NULL").unionByName(under_shared).unionByName(shared)
    return everything.select("key", "conv_id", "depth", "parent_conv_id", *COUNTS)
