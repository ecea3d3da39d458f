"""Passages that repeat across documents, by a sparse suffix array.

Of all word suffixes of the corpus only those at content-selected minimisers
are kept, and with each the hashes of the passages that selected it.  Equal
passages select equal suffixes, which the sort puts next to each other, so
passages are compared among neighbours only.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketbars.llm.common import cut, quoted, table

CORE = 32  # words by which suffixes are selected and sorted
SUFFIX = "core long, passages binary, doc long, start int"


def sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def core_hashes(ids: np.ndarray) -> np.ndarray:
    """Hash of every run of CORE words, by doubling."""
    h = (ids + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(29)
    size = 1
    while size < CORE:
        h = h[:-size] * np.uint64(0xBF58476D1CE4E5B9 + 2 * size) + h[size:]
        h ^= h >> np.uint64(32)
        size *= 2
    return h


def suffixes(text: bytes | None, least: int) -> tuple[np.ndarray, ...] | None:
    """Kept suffixes of a whole text: hash of the core, first passage and number
    of passages; and the hash of every passage of ``least`` words.

    A passage selects the least core hash in it, whatever stands around the
    passage.  Neighbouring passages mostly select the same one."""
    words = text.lower().split() if text else []
    if len(words) < least:
        return None
    h, reach = core_hashes(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))), least - CORE
    lowest = sliding(h, reach + 1, np.minimum)
    whole = h[: len(lowest)]
    for step in [*range(CORE, reach, CORE), reach]:  # cores that together cover the passage
        whole = whole * np.uint64(0x9E3779B97F4A7C15) + h[step : step + len(lowest)]
        whole ^= whole >> np.uint64(32)
    at = np.arange(len(lowest))
    fresh = np.append(True, lowest[1:] != lowest[:-1])
    # One word over and over selects the same core for long; that is cut too.
    start = np.flatnonzero((at - np.maximum.accumulate(np.where(fresh, at, 0))) % (reach + 1) == 0)
    return lowest[start].view(np.int64), start.astype(np.int32), np.diff(np.append(start, len(lowest))), whole


def keep_suffixes(least: int, passages_at_once: int = 1 << 20):
    def packed(found: list[tuple]) -> pa.RecordBatch:
        core, start, count, whole = (np.concatenate(x) for x in zip(*(s for _, s in found)))
        docs = np.repeat([d for d, _ in found], [len(s[0]) for _, s in found])
        ends = np.append(0, np.cumsum(8 * count)).astype(np.int32)
        passages = pa.Array.from_buffers(pa.binary(), len(core), [None, pa.py_buffer(ends), pa.py_buffer(whole)])
        return pa.RecordBatch.from_arrays([pa.array(core), passages, pa.array(docs), pa.array(start)], names=["core", "passages", "doc", "start"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            found, held = [], 0
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if s := suffixes(text.as_py(), least):
                    found.append((doc, s))
                    held += len(s[-1])
                if held >= passages_at_once:
                    yield packed(found)
                    found, held = [], 0
            if found:
                yield packed(found)

    return run


def compare_neighbours(least: int):
    """Reads suffixes in sorted order and returns the passages that several
    documents of a batch hold, neighbouring ones as one.

    The first and last core of a batch may go on in others.  Their passages are
    returned too, without an end and with their hash: all that one document
    holds alone, and two of those that several hold."""

    def shared(batch: pa.RecordBatch) -> pa.RecordBatch:
        core = batch["core"].to_numpy()
        edges, same = (core[0], core[-1]), core[1:] == core[:-1]
        rows = batch.filter(pa.array(np.append(same, True) | np.append(True, same)))
        count = pc.binary_length(rows["passages"]).to_numpy() // 8
        row = np.repeat(np.arange(len(count)), count)
        start = rows["start"].to_numpy()[row] + (np.arange(len(row)) - (np.cumsum(count) - count)[row]).astype(np.int32)
        core, doc, whole = rows["core"].to_numpy()[row], rows["doc"].to_numpy()[row], np.frombuffer(b"".join(rows["passages"].to_pylist()), np.int64)
        order = np.lexsort((doc, whole, core))
        c, w, d = core[order], whole[order], doc[order]
        opens = np.append(True, (c[1:] != c[:-1]) | (w[1:] != w[:-1]))
        closes = np.append(opens[1:], True)
        several = (d[opens] != d[closes])[np.cumsum(opens) - 1]
        left = order[np.isin(c, edges) & (~several | opens | closes)]
        hit = np.zeros(len(row), bool)
        hit[order] = several
        joined = hit[1:] & hit[:-1] & (row[1:] == row[:-1])
        first, last = hit & ~np.append(False, joined), hit & ~np.append(joined, False)
        found, none = int(first.sum()), len(left)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.append(doc[first], doc[left])),
                pa.array(np.append(start[first], start[left])),
                pa.array(np.append(start[last] + np.int32(least), np.zeros(none, np.int32)), mask=np.arange(found + none) >= found),
                pa.array(np.append(np.zeros(found, np.int64), core[left])),
                pa.array(np.append(np.zeros(found, np.int64), whole[left])),
            ],
            names=["doc", "start", "end", "core", "passage"],
        )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        return (shared(batch) for batch in batches if batch.num_rows)

    return run


def repeated_passages(docs: DataFrame, text: str = "text", key: str = "doc_id", least: int = 50) -> DataFrame:
    """``doc, start, end``: word positions (end exclusive) of every passage of at
    least ``least`` words that another document holds too.

    Words are cut at ASCII white space, A-Z count as a-z; overlapping passages
    of a document are merged.  Keys are whole numbers; rows with a null key take
    no part, nor do null or shorter texts, and rows of equal key are one
    document."""
    if least <= CORE:
        raise ValueError(f"passages must be longer than {CORE} words")
    source = docs.where(quoted(key).isNotNull()).select(quoted(key).cast("long"), quoted(text).cast("binary"))
    order = ["core", "passages", "doc", "start"]
    ranked = source.mapInArrow(keep_suffixes(least), SUFFIX).repartitionByRange(*order).sortWithinPartitions(*order)
    found = cut(ranked.mapInArrow(compare_neighbours(least), "doc long, start int, end int, core long, passage long"))
    # Passages at the edges of batches meet their equals of other batches here.
    edges = found.where("end is null")
    several = edges.groupBy("core", "passage").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high")
    met = edges.join(several, ["core", "passage"], "left_semi").select("doc", "start", (F.col("start") + least).alias("end"))
    spans = found.where("end is not null").select("doc", "start", "end").unionAll(met)
    by_start = Window.partitionBy("doc").orderBy("start", "end")
    before = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    runs = spans.withColumn("new", F.when(F.col("start") <= before, 0).otherwise(1)).withColumn("run", F.sum("new").over(by_start))
    return runs.groupBy("doc", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("run")


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that several documents hold."""
    found = repeated_passages(table(spark, folder, "documents"))
    return found.select(F.col("doc").alias("doc_id"), F.col("start").alias("start_word"), F.col("end").alias("end_word"))
