"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Fingerprints within four bits of each other agree in at least two of six
blocks of bits, whatever the four bits are.  So each pair of blocks and its
value names a shard, and linked fingerprints meet in one of them.  Shards with
too many fingerprints are split by their other bits in the same way.  A BK-tree
over each shard's fingerprints finds the links, and connected components of
the links are the groups of near duplicates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars.llm.common import annotate, cut, quoted, table
from marketbars.llm.components import components

BLOCKS = [(0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10)]  # first bit, bits


def fingerprint(text: bytes | None, shingle_words: int = 4, seed: int = 42) -> int:
    """64-bit SimHash of the whole text: a bit is set where over half of the
    hashes of its word shingles, repeats included, have it set.

    A-Z count as a-z.  A text with fewer words than a shingle is one shingle;
    one without words, or null, has fingerprint 0."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    line = b" ".join(words)
    starts = np.cumsum([0] + [len(w) + 1 for w in words])
    reach = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], seed) for a, b in zip(starts[:-reach].tolist(), (starts[reach:] - 1).tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[i : i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int((2 * ones > len(hashes)) @ (np.uint64(1) << np.arange(64, dtype=np.uint64)))


def fingerprints(docs: DataFrame, text: str, key: str, shingle_words: int) -> DataFrame:
    """``key, fp`` with the fingerprint's 64 bits as a signed long."""
    made = lambda texts: [np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)]
    return annotate(docs.select(quoted(key).alias("key"), quoted(text).alias("t")), "t", made, [T.StructField("fp", T.LongType())], keep=["key"])


# --- BK-trees -------------------------------------------------------------


def grow(shard: np.ndarray, fp: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A BK-tree per shard, all grown level by level at once.

    ``shard`` is sorted.  Returns each row's root, and the edges: sorted by
    65 * parent + distance, with the child of each."""
    first = np.flatnonzero(np.diff(shard, prepend=shard[0] - 1))
    root = np.repeat(first, np.diff(np.append(first, len(shard))))
    above, rest = root.copy(), np.setdiff1d(np.arange(len(fp)), first, assume_unique=True)
    edges, children = [], []
    while len(rest):
        edge = above[rest] * 65 + np.bitwise_count(fp[rest] ^ fp[above[rest]])
        taken, child, own = np.unique(edge, return_index=True, return_inverse=True)
        edges.append(taken)
        children.append(rest[child])
        above[rest] = rest[child][own]  # others go down that edge
        rest = np.delete(rest, child)
    edge, child = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (edges, children))
    order = np.argsort(edge)
    return root, edge[order], child[order]


def linked(shard: np.ndarray, fp: np.ndarray, radius: int, most: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs of one shard at most ``radius`` bits apart, each once.

    Every row walks its shard's tree, following only edges whose distance lies
    within the radius of its own distance to the parent.  At most about
    ``most`` steps are held at a time."""
    root, edge, child = grow(shard, fp)
    walks = [(np.arange(len(fp)), root)]
    while walks:
        who, node = walks.pop()
        if len(who) > most:
            half = len(who) // 2
            walks += [(who[:half], node[:half]), (who[half:], node[half:])]
            continue
        far = np.bitwise_count(fp[who] ^ fp[node]).astype(np.int64)
        near = (far <= radius) & (who < node)
        yield who[near], node[near]
        low = np.searchsorted(edge, node * 65 + np.maximum(far - radius, 0))
        ways = np.searchsorted(edge, node * 65 + np.minimum(far + radius, 64), "right") - low
        if ways.any():
            step = np.repeat(low, ways) + np.arange(ways.sum()) - np.repeat(np.cumsum(ways) - ways, ways)
            walks.append((np.repeat(who, ways), child[step]))


def joined_up(links: Iterable[tuple[np.ndarray, np.ndarray]], n: int) -> np.ndarray:
    """Least row that each of n rows can reach over the links, which are taken
    up as they come and not kept."""
    label = np.arange(n)
    for a, b in links:
        a, b = label[a], label[b]
        apart = a != b
        a, b = a[apart], b[apart]
        while len(a):
            low = np.minimum(a, b)
            np.minimum.at(label, a, low)
            np.minimum.at(label, b, low)
            while (label[label] != label).any():
                label = label[label]
            a, b = label[a], label[b]
            apart = a != b
            a, b = a[apart], b[apart]
    return label


def shard_links(radius: int, rows_at_once: int = 200_000):
    """Reads rows (shard, fp, id) sorted by shard and returns, for each row that
    has links in its shard, one link to its group there.  A shard is held in
    memory whole; others are read as they come."""

    def links(held: pa.RecordBatch) -> pa.RecordBatch:
        shard, fp, ids = (held.column(i).to_numpy() for i in range(3))
        label = joined_up(linked(shard, fp.view(np.uint64), radius), len(fp))
        moved = np.flatnonzero(label != np.arange(len(label)))
        return pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[label[moved]])], names=["a", "b"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        whole = lambda: pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < rows_at_once:
                continue
            rows = whole()
            shard = rows.column(0).to_numpy()
            ends = int(np.searchsorted(shard, shard[-1]))  # the last shard may go on
            if ends:
                yield links(rows.slice(0, ends))
            held = [rows.slice(ends)]
        if sum(b.num_rows for b in held):
            yield links(whole())

    return run


def split_shards(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
    """Deals rows (shard, free, fp, id) to smaller shards, five for each row.

    ``free`` marks the bits in which a shard's fingerprints may differ.  Cut in
    five, one part at least is equal in fingerprints within four bits."""
    for batch in batches:
        shard, free, fp, ids = (batch.column(i).to_numpy() for i in range(4))
        for mask in np.unique(free):
            rows = free == mask
            bits = np.flatnonzero(np.unpackbits(np.array([mask]).astype("<i8").view(np.uint8), bitorder="little"))
            for part in np.array_split(bits, 5):
                own = np.bitwise_or.reduce(np.uint64(1) << part.astype(np.uint64)).view(np.int64)
                n = int(rows.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (shard[rows], np.full(n, own), np.full(n, mask & ~own), fp[rows], ids[rows])], names=["above", "part", "free", "fp", "id"]
                )


def sized_shards(nodes: DataFrame, most: int) -> DataFrame:
    """``shard, fp, id``: every fingerprint in all its shards, none of which has
    more than ``most`` (16 or more) fingerprints."""
    mask = lambda b: ((1 << b[1]) - 1) << b[0]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    part = lambda b: F.shiftrightunsigned("fp", b[0]).bitwiseAND((1 << b[1]) - 1)
    shards = [
        F.struct((F.lit(n << 22) + part(a) * (1 << 11) + part(b)).alias("shard"), F.lit(signed((1 << 64) - 1 - mask(a) - mask(b))).cast("long").alias("free"))
        for n, (a, b) in enumerate(combinations(BLOCKS, 2))
    ]
    dealt, done = nodes.select(F.explode(F.array(*shards)).alias("s"), "fp", "id").select("s.shard", "s.free", "fp", "id"), None
    while True:
        large = cut(dealt.groupBy("shard").count().where(F.col("count") > most).select("shard"))
        any_large = not large.isEmpty()
        small = (dealt.join(F.broadcast(large), "shard", "left_anti") if any_large else dealt).select("shard", "fp", "id")
        done = done.unionAll(small) if done else small
        if not any_large:
            return done
        parts = dealt.join(F.broadcast(large), "shard", "left_semi").select("shard", "free", "fp", "id").mapInArrow(split_shards, "above long, part long, free long, fp long, id long")
        dealt = cut(parts.select(F.xxhash64("above", "part", F.col("fp").bitwiseAND(F.col("part"))).alias("shard"), "free", "fp", "id"))


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle_words: int = 4, radius: int = 4, most: int = 20_000) -> DataFrame:
    """``key, fingerprint, component`` of every row: the component is the least
    key reachable over fingerprints at most ``radius`` (4 or fewer) bits apart.

    Keys are whole numbers; rows with a null key take no part in linking but
    keep their group's component.  Null and empty texts share fingerprint 0
    and are linked like any other.  Repeated rows come back repeated.  A task
    compares at most ``most`` fingerprints with each other."""
    if radius > len(BLOCKS) - 2:
        raise ValueError("fingerprints more than 4 bits apart need not share two blocks")
    if most < 16:
        raise ValueError("16 fingerprints may differ in four bits only, and cannot be split")
    marks = cut(fingerprints(docs, text, key, shingle_words))
    # Equal fingerprints are one node, named by its least key.
    nodes = cut(marks.where("key is not null").groupBy("fp").agg(F.min("key").cast("long").alias("id")))
    dealt = sized_shards(nodes, most).repartition("shard").sortWithinPartitions("shard")
    groups = components(dealt.mapInArrow(shard_links(radius), "a long, b long"))
    named = cut(nodes.join(groups, nodes.id == groups.node, "left").select("fp", F.coalesce("component", "id").alias("component")))
    return marks.join(named, "fp", "left").select("key", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.select(F.col("key").alias("doc_id"), "fingerprint", F.col("component").alias("component_id"))
