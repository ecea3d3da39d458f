"""Benchmark passages in documents, by greedy string tiling.

Shared word runs found by a running Karp-Rabin hash seed the search.  For each
benchmark item the longest match not yet covered is marked, again and again,
and the share of the item that the tiles cover decides.  Tiles may come in any
order, so a passage whose sentences were moved about is still found.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars.llm.common import WORD, annotate, quoted, table

SEED_WORDS = 5
COVERAGE = 0.8
BASE = np.uint64(6364136223846793005)
LEAKS = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()), T.StructField("coverage", T.DoubleType()), T.StructField("tiles", T.IntegerType())]))


def running_hashes(ids: np.ndarray) -> np.ndarray:
    """Polynomial hash, modulo 2**64, of every run of SEED_WORDS word ids."""
    n = len(ids) - SEED_WORDS + 1
    out = np.zeros(max(n, 0), np.uint64)
    for k in range(SEED_WORDS if n > 0 else 0):
        out = out * BASE + ids[k : k + n]
    return out


@dataclass
class SeedIndex:
    """Seeds of a block of benchmark items, sorted by hash."""

    words: dict[bytes, int]
    items: list[int]
    ids: list[np.ndarray]
    hashes: np.ndarray
    item: np.ndarray
    position: np.ndarray

    @classmethod
    def build(cls, rows: list[tuple[int, bytes]]) -> SeedIndex:
        words: dict[bytes, int] = {}
        items, ids = [], []
        for item_id, text in rows:
            own = text.lower().split()
            if len(own) >= SEED_WORDS:
                items.append(item_id)
                ids.append(np.array([words.setdefault(w, len(words) + 1) for w in own], np.uint64))
        seeds = [running_hashes(x) for x in ids]
        hashes = np.concatenate(seeds) if seeds else np.zeros(0, np.uint64)
        item = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
        position = np.concatenate([np.arange(len(s)) for s in seeds]) if seeds else np.zeros(0, int)
        order = np.argsort(hashes, kind="stable")
        return cls(words, items, ids, hashes[order], item[order], position[order])

    def leaks(self, text: bytes | None, least: float) -> list[dict]:
        """Items of which tiles in the whole text cover at least ``least``."""
        if not text or not self.items:
            return []
        get = self.words.get
        ids = np.array([get(w, 0) for w in text.lower().split()], np.uint64)
        hashes = running_hashes(ids)
        low, high = np.searchsorted(self.hashes, hashes, "left"), np.searchsorted(self.hashes, hashes, "right")
        spots = np.flatnonzero(high > low)
        if not len(spots):
            return []
        times = (high - low)[spots]
        at = np.repeat(spots, times)
        seed = np.repeat(low[spots], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        found = []
        for k in np.unique(self.item[seed]):
            own = self.item[seed] == k
            doc_at, item_at, size = at[own], self.position[seed][own], len(self.ids[k])
            if np.count_nonzero(np.bincount((item_at[:, None] + np.arange(SEED_WORDS)).ravel())) < least * size:
                continue  # not even overlapping seeds cover enough
            covered, tiles = tile(doc_at, item_at, ids, self.ids[k])
            if covered >= least * size:
                found.append({"item_id": self.items[k], "coverage": covered / size, "tiles": tiles})
        return found


def tile(doc_at: np.ndarray, item_at: np.ndarray, doc: np.ndarray, item: np.ndarray) -> tuple[int, int]:
    """Words of the item covered by greedily chosen tiles, and their number.

    Seeds that follow each other on one diagonal make a match.  The longest
    match is marked first (ties: earliest in the document); one that has lost
    words to a marked tile goes on with what is left of it, if that is still a
    seed long."""
    order = np.lexsort((doc_at, doc_at - item_at))
    doc_at, item_at = doc_at[order], item_at[order]
    same = (doc[doc_at[:, None] + np.arange(SEED_WORDS)] == item[item_at[:, None] + np.arange(SEED_WORDS)]).all(axis=1)
    doc_at, item_at = doc_at[same], item_at[same]  # hashes only suggest
    if not len(doc_at):
        return 0, 0
    breaks = np.flatnonzero((np.diff(doc_at) != 1) | (np.diff(item_at) != 1)) + 1
    starts, ends = np.append(0, breaks), np.append(breaks, len(doc_at))
    matches = [(int(e - s) + SEED_WORDS - 1, int(doc_at[s]), int(item_at[s])) for s, e in zip(starts, ends)]
    by_length: dict[int, list[tuple[int, int]]] = {}
    for n, d, i in matches:
        by_length.setdefault(n, []).append((d, i))
    used_doc, used_item, tiles = np.zeros(len(doc), bool), np.zeros(len(item), bool), 0
    for n in range(max(by_length), SEED_WORDS - 1, -1):
        for d, i in sorted(by_length.pop(n, [])):
            free = ~(used_doc[d : d + n] | used_item[i : i + n])
            if free.all():
                used_doc[d : d + n] = used_item[i : i + n] = True
                tiles += 1
                continue
            edges = np.flatnonzero(np.diff(np.concatenate([[0], free, [0]])))
            for a, b in zip(edges[::2], edges[1::2]):
                if b - a >= SEED_WORDS:
                    by_length.setdefault(int(b - a), []).append((d + int(a), i + int(a)))
    return int(used_item.sum()), tiles


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", coverage: float = COVERAGE, block_words: int = 2_000_000, keep: list[str] | None = None) -> DataFrame:
    """Adds ``leaks`` to every row: the benchmark items whose tiles in the text
    cover at least ``coverage`` of their words, [] where there is none.

    Words are cut at ASCII white space and compared without regard to the case
    of A-Z.  Items of fewer than five words, or with a null id or text, are not
    searched for.  The benchmark is broadcast in blocks of about
    ``block_words`` words, however large it is, each held against all rows."""
    spark = docs.sparkSession
    items = benchmark.select(quoted(item).cast("long").alias("i"), quoted(item_text).alias("t")).where("i is not null and t is not null")
    words = items.agg(F.sum(F.regexp_count("t", F.lit(WORD)))).first()[0] or 0
    blocks = -(-words // block_words)
    out, kept = docs, docs.columns if keep is None else keep
    for b in range(max(1, blocks)):
        rows = items.where(F.pmod(F.xxhash64("i"), F.lit(max(1, blocks))) == b).select("i", F.col("t").cast("binary")).collect()
        shared = spark.sparkContext.broadcast(SeedIndex.build(sorted((r.i, bytes(r.t)) for r in rows)))

        def search(texts: list[bytes | None], index=shared) -> list:
            return [[index.value.leaks(t, coverage) for t in texts]]

        last = b + 1 >= blocks
        out = annotate(out, text, search, [T.StructField(f"leaks in block {b}", LEAKS)], (kept if last else [*docs.columns]) + [f"leaks in block {k}" for k in range(b)])
    every = F.concat(*[quoted(f"leaks in block {b}") for b in range(max(1, blocks))])
    return out.select(*[quoted(c) for c in kept if c.lower() != "leaks"], every.alias("leaks"))


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark passages, a row per document and item."""
    found = find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", F.inline("leaks"))
