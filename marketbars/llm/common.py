"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from marketbars.session import checkpoint_root

# Words are runs of anything but the six ASCII white-space characters, which
# is also how Python's bytes.split() cuts.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def quoted(name: str) -> Column:
    """A column by its exact name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def numbered(df: DataFrame, *names: str) -> tuple[DataFrame, list[str]]:
    """The table with its columns called c0, c1 and so on, so that none clashes
    with an operator's own, and what the named ones are called there."""
    places = {name.lower(): f"c{i}" for i, name in enumerate(df.columns)}
    return df.toDF(*places.values()), [places[name.lower()] for name in names]


def fold(key: Column, n: int) -> Column:
    """A stable split of rows into ``n`` folds by the key's text."""
    return F.crc32(key.cast("string").cast("binary")) % n


def cut(df: DataFrame) -> DataFrame:
    """Writes ``df`` to the cluster's shared checkpoint folder and reads it
    from there, so that a lost executor costs no recomputation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def annotate(
    df: DataFrame,
    text: str,
    fn: Callable[[list[bytes | None]], list],
    fields: list[T.StructField],
    keep: list[str] | None = None,
) -> DataFrame:
    """Adds columns that ``fn`` derives from whole texts, in Arrow batches.

    ``fn`` takes the texts of a batch as UTF-8 (None for null) and returns one
    sequence per field.  Kept columns (all by default) pass through; one whose
    name a new field takes, in any letter case, is replaced.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    schema = T.StructType([df.schema[c] for c in kept] + fields)
    types = [to_arrow_type(f.dataType) for f in fields]
    # Numbered, since mapInArrow cannot take names with dots.
    source = df.select(*[quoted(c).alias(f"c{i}") for i, c in enumerate(kept)], quoted(text).cast("binary").alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            *same, texts = batch.columns
            made = [pa.array(v, type=t) for v, t in zip(fn(texts.to_pylist()), types)]
            yield pa.RecordBatch.from_arrays(same + made, names=schema.names)

    return source.mapInArrow(run, schema)
