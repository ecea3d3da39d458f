"""Ranked lexical search by the Best Position Algorithm.

Each term has a list of the documents that hold it, those of highest impact
first.  A search reads its terms' lists downward side by side and looks every
new document up in all the other lists.  A list's best position is the last
one up to which all its documents are known, read there or not.  No unknown
document scores more than the impacts at the best positions together, so the
search ends once that sum is below the lowest score of a full top list.

Documents stay where they are: every batch of a partition has lists of its own
and goes on from the scores reached so far; the partitions' top lists are
merged at the end.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketbars.llm.common import cut, quoted, table

# ASCII letters, lower-cased, digits and all other characters make up terms.
TERMS = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
DOCUMENTS, LENGTH = -1, -2  # counted beside the terms
FIRST_READ = 16
SLICE = 8 << 20  # bytes of text that have lists together


def terms(text: bytes) -> list[bytes]:
    return text.translate(TERMS).split()


@dataclass
class Searches:
    """A block of searches: their terms by number, with multiplicities."""

    ids: list[int]
    vocabulary: dict[bytes, int]
    asked: list[dict[int, int]]

    @classmethod
    def read(cls, rows: Iterable[tuple[int, bytes]]) -> Searches:
        found: dict[int, Counter] = {}
        for i, text in rows:
            found.setdefault(i, Counter()).update(terms(text))
        vocabulary: dict[bytes, int] = {}
        asked = [{vocabulary.setdefault(t, len(vocabulary)): n for t, n in own.items()} for own in found.values()]
        return cls(list(found), vocabulary, asked)


@dataclass
class Batch:
    """Which of the asked terms some documents hold, and how often."""

    length: np.ndarray
    doc: np.ndarray
    term: np.ndarray
    times: np.ndarray

    @classmethod
    def read(cls, texts: pa.Array, vocabulary: dict[bytes, int]) -> Batch:
        length, held, times = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for text in texts:
            own = terms(text.as_py() or b"")
            known, n = np.unique(np.fromiter(map(vocabulary.get, own, repeat(-1)), np.int64, len(own)), return_counts=True)
            length.append(len(own))
            held.append(known[known >= 0])
            times.append(n[known >= 0])
        return cls(np.array(length, np.int64), np.repeat(np.arange(len(length)), [len(h) for h in held[1:]]), np.concatenate(held), np.concatenate(times))


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut so that each holds about ``SLICE`` bytes of text."""
    for batch in batches:
        part = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64)) // SLICE
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for a, b in zip(starts, np.append(starts[1:], len(part))):
            yield batch.slice(a, b - a)


def statistics(docs: DataFrame, searches: Searches) -> dict[int, int]:
    """Documents that hold each asked term, all documents with terms, and the
    terms of all with repeats: as many rows as the searches have terms."""
    shared = docs.sparkSession.sparkContext.broadcast(searches.vocabulary)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, length = np.zeros(len(shared.value), np.int64), 0, 0
        for batch in slices(batches):
            read = Batch.read(batch.column(1), shared.value)
            holding += np.bincount(read.term, minlength=len(holding))
            documents, length = documents + np.count_nonzero(read.length), length + int(read.length.sum())
        some = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array([DOCUMENTS, LENGTH, *some.tolist()]), pa.array([documents, length, *holding[some].tolist()])], names=["term", "n"])

    return dict(docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())


class ImpactLists:
    """Documents of each term, highest impact first, and by document."""

    def __init__(self, batch: Batch, ids: np.ndarray, documents: int, length: int):
        self.ids = ids
        size = 100 - 75 + (75 * batch.length * documents) // max(length, 1)
        impact = (1_000_000_000 * batch.times) // (1000 * batch.times + 8 * size[batch.doc])
        self.ranked, self.sorted = {}, {}
        for kept, order in ((self.ranked, np.lexsort((batch.doc, -impact, batch.term))), (self.sorted, np.lexsort((batch.doc, batch.term)))):
            own = batch.term[order]
            starts = np.flatnonzero(np.diff(own, prepend=-1))
            for a, b in zip(starts, np.append(starts[1:], len(own))):
                kept[int(own[a])] = (batch.doc[order[a:b]], impact[order[a:b]])

    def scores(self, docs: np.ndarray, weights: dict[int, int]) -> np.ndarray:
        """Direct accesses: the documents' impacts in all lists, weighted."""
        total = np.zeros(len(docs), np.int64)
        for term, weight in weights.items():
            there, impact = self.sorted[term]
            place = np.minimum(np.searchsorted(there, docs), len(there) - 1)
            total += weight * np.where(there[place] == docs, impact[place], 0)
        return total

    def search(self, asked: dict[int, int], k: int, top: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Takes these documents into a top list of (scores, ids)."""
        weights = {t: w for t, w in asked.items() if w and t in self.ranked}
        known, best = np.zeros(len(self.ids), bool), dict.fromkeys(weights, 0)
        start, stop = 0, FIRST_READ
        while any(best[t] < len(self.ranked[t][0]) for t in weights):
            read = np.unique(np.concatenate([self.ranked[t][0][start:stop] for t in weights]))
            fresh = read[~known[read]]
            known[fresh] = True
            top = highest(np.append(top[0], self.scores(fresh, weights)), np.append(top[1], self.ids[fresh]), k)
            bound = 0
            for t, weight in weights.items():
                docs, impact = self.ranked[t]
                unknown = ~known[docs[best[t]:]]
                best[t] = best[t] + int(unknown.argmax()) if unknown.any() else len(docs)
                bound += weight * int(impact[best[t] - 1]) if best[t] < len(docs) else 0
            if len(top[0]) == k and bound < top[0][-1]:
                break
            start, stop = stop, 2 * stop
        return top


def highest(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores above 0, ties to the smaller id."""
    order = np.lexsort((ids, -scores))[:k]
    order = order[scores[order] > 0]
    return scores[order], ids[order]


def search_block(docs: DataFrame, searches: Searches, k: int) -> DataFrame:
    """Top lists of one block of searches, a list per partition."""
    counts = statistics(docs, searches)
    documents, length = counts.get(DOCUMENTS, 0), counts.get(LENGTH, 0)
    weight = {t: floor(1000 * log((2 * documents + 2) / (2 * n + 1))) for t, n in counts.items() if t >= 0}
    asked = [{t: weight[t] * n for t, n in own.items() if t in weight} for own in searches.asked]
    shared = docs.sparkSession.sparkContext.broadcast((searches.ids, searches.vocabulary, asked))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vocabulary, asked = shared.value
        tops = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(ids)
        for batch in slices(batches):
            lists = ImpactLists(Batch.read(batch.column(1), vocabulary), batch.column(0).to_numpy(), documents, length)
            tops = [lists.search(own, k, top) for own, top in zip(asked, tops)]
        of = np.repeat(np.array(ids, np.int64), [len(s) for s, _ in tops])
        scores, found = (np.concatenate([np.zeros(0, np.int64), *[t[side] for t in tops]]) for side in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(of), pa.array(found), pa.array(scores)], names=["item", "doc", "score"])

    return docs.mapInArrow(scan, "item long, doc long, score long")


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", block_terms: int = 200_000
) -> DataFrame:
    """Each item's ``k`` best documents: ``item, rank, key, score``.

    Terms are runs of characters other than ASCII signs and white space, with
    only A-Z lower-cased.  A rare term weighs more, and one that comes often in
    a short document.  Ties go to the smaller id; documents that share no term
    with an item are not listed.  Null texts have no terms and rows with a null
    id take no part; an item id that comes with several texts asks for the
    terms of all of them, while repeated rows of an item count once and those
    of a document each time.  Items are searched in blocks of about
    ``block_terms`` words, however many there are, each against all documents."""
    rows = docs.where(quoted(key).isNotNull()).select(quoted(key).cast("long").alias("doc"), quoted(text).cast("binary").alias("text"))
    wanted = items.select(quoted(item).cast("long").alias("item"), quoted(item_text).cast("binary").alias("text")).dropna().distinct()
    size = wanted.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks, lists = max(1, -(-size // (6 * block_terms))), []
    for b in range(blocks):
        own = wanted.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == b).collect()
        found = search_block(rows, Searches.read(sorted((r.item, bytes(r.text)) for r in own)), k)
        lists.append(cut(found) if blocks > 1 else found)  # one block is done before the next is read
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    ranked = reduce(DataFrame.unionAll, lists).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(item), "rank", F.col("doc").alias(key), "score")


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents most like each benchmark item."""
    return rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
