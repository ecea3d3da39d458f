from __future__ import annotations

import datetime as dt
import json
import os
import sys

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from marketbars.sources.feeds import ENVELOPE_SCHEMA

BASE = dt.datetime(2024, 1, 2, 1, 0, 0, tzinfo=dt.timezone.utc)  # 09:00 in Asia/Singapore


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[4]")
        .appName("marketbars-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


def at(ms: int) -> dt.datetime:
    return BASE + dt.timedelta(milliseconds=ms)


def envelope(spark, rows, topic="t"):
    """Feed table from (partition, offset, ms, payload) tuples; payload is a
    JSON-able object, raw text (str), bytes, or None for a tombstone."""
    out = []
    for part, off, ms, payload in rows:
        if payload is None:
            value = None
        elif isinstance(payload, bytes):
            value = payload
        elif isinstance(payload, str):
            value = payload.encode()
        else:
            value = json.dumps(payload).encode()
        out.append((None, value, topic, part, off, at(ms)))
    return spark.createDataFrame(out, ENVELOPE_SCHEMA)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
