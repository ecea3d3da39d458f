"""From raw documents to the shards of a training corpus.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.  ``folder``
holds the benchmark table.  All stages but the last return the columns of
their input, whatever those are called.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketbars.llm.common import quoted, table
from marketbars.llm.decontaminate import find_leaks
from marketbars.llm.language import UNKNOWN, fit, identify, with_letters
from marketbars.llm.mixing import mix
from marketbars.llm.sharding import shard
from marketbars.llm.simhash import near_duplicates
from marketbars.session import checkpoint_root

ROW = "columns of the document"


def packed(docs: DataFrame, *apart: str) -> DataFrame:
    """The named columns, and all others in one, so that no name can clash
    with what an operator adds."""
    rest = [quoted(c) for c in docs.columns if c not in apart]
    return docs.select(F.struct(*rest, F.lit(0).alias("-")).alias(ROW), *apart)


def unpacked(result: DataFrame, like: DataFrame, *apart: str) -> list[Column]:
    return [quoted(c) if c in apart else quoted(ROW).getField(c).alias(c) for c in like.columns]


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents in no language: null, empty or without letters.

    Where no document is labelled there is no language to tell, and all texts
    with a letter stay."""
    model, rows = fit(docs), packed(docs, "text")
    found = identify(rows, model).where(F.col("lang_pred") != UNKNOWN) if model else with_letters(rows)
    return found.select(*unpacked(found, docs, "text"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document of the least id of every group of near duplicates,
    once if its row is repeated.  Documents without an id belong to no group
    and all stay."""
    kept = near_duplicates(docs).where("key = component").select(F.col("key").alias("doc_id")).distinct()
    once = docs.join(kept, "doc_id", "left_semi").withColumn(ROW, F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id")))
    return once.where(quoted(ROW) == 1).select(*[quoted(c) for c in docs.columns]).unionAll(docs.where("doc_id is null"))


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    found = find_leaks(packed(docs, "text"), table(spark, folder, "benchmark")).where(F.size("leaks") == 0)
    return found.select(*unpacked(found, docs, "text"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or leaves out whole documents so that sources come near their
    target weights.

    A document comes once for each time the mix takes all its words; what it
    takes beyond that decides, against a hash of the id, whether it comes once
    more.  Texts without words give nothing to a mix and go."""
    found = mix(packed(docs, "doc_id", "text", "source"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 20)) / (1 << 20)
    copies = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.greatest("size", F.lit(1)) + draw)).otherwise(0).cast("int")
    return found.withColumn("copy", F.explode(F.array_repeat(F.lit(0), copies))).select(*unpacked(found, docs, "doc_id", "text", "source"))


def even_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deals the documents to 16 shards of near-equal bytes."""
    return shard(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark passages", free_of_benchmarks),
    ("mixing", mixed_sources),
    ("shards", even_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents table in ``folder``.

    Stages are written below the session's checkpoint folder, under a new name
    for each run."""
    docs, place = table(spark, folder, "documents"), os.path.join(checkpoint_root(spark), "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        path = os.path.join(place, name.replace(" ", "_"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
