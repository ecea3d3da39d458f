"""Decoding of raw feed messages into typed records.

A tick or open-interest message is a JSON object whose values are records; a
contract message is a JSON array of records.  Decoding follows the lenient
rules the feeds' producers rely on:

* numbers may be JSON numbers or numeric text; integer fields keep the whole
  part and must fit 32 bits;
* a missing or null number is 0 and a missing or null boolean is false, while
  strings, lists and nested objects stay null; missing members of a present
  nested object are 0;
* unknown fields are ignored and text is kept exactly;
* an object key given twice keeps its last value at its first position.

A message that breaks the shape or a field's type is rejected as a whole, with
the first reason that applies: ``null_value``, ``invalid_json``,
``wrong_shape`` or ``bad_field``.  Rejected messages give no records; the
quarantine lists them.

Nearly all payloads of ticks and snapshots give every field with its own JSON
type, and Spark's JSON reader turns them into typed records at once.  Only the
others are parsed again, with scalar fields as text so that a field's spelling is
visible for validation, and where that fails (an entry that is not an object, or a
bad document) once more to tell the reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars.functions import coerce as C

S = T.StringType()

# Kinds of fields in a record.
INT, DOUBLE, BOOL, TEXT, OBJECT, TEXT_LIST = "int", "double", "bool", "text", "object", "text_list"


@dataclass(frozen=True)
class Field:
    name: str
    kind: str
    members: tuple[str, ...] = ()  # numeric members of a nested object


@dataclass(frozen=True)
class RecordLayout:
    """Fields of one record type, in declaration order."""

    fields: tuple[Field, ...]

    @property
    def raw_schema(self) -> T.StructType:
        members = lambda f: T.StructType([T.StructField(m, S) for m in f.members])
        return T.StructType([T.StructField(f.name, members(f) if f.kind == OBJECT else S) for f in self.fields])

    @property
    def nested(self) -> list[str]:
        return [f.name for f in self.fields if f.kind == OBJECT]

    @property
    def mistyped_object(self) -> str:
        """Pattern of a payload that somewhere gives a field with the name of a
        nested object as anything else, perhaps in a place that does not count."""
        return rf'"({"|".join(self.nested)})"\s*:\s*[^\s{{n]'

    @property
    def uncommon(self) -> str:
        """Pattern of a payload without escapes in which a nested object may be
        mistyped, or a text or list may hold anything but strings."""
        names = lambda kind: "|".join(f.name for f in self.fields if f.kind == kind)
        strings = r'\[\s*+(?:"[^"]*+"\s*+,?+\s*+)*+\]'
        found = [rf'{names(OBJECT)})"\s*+:\s*+[^{{n]', rf'{names(TEXT)})"\s*+:\s*+[^"n]']
        found += [rf'{names(TEXT_LIST)})"\s*+:\s*+(?!n|{strings})'] if names(TEXT_LIST) else []
        return '"(?:' + "|".join(f"(?:{p}" for p in found) + ")"

    def typed_type(self, f: Field) -> T.DataType:
        if f.kind == INT:
            return T.IntegerType()
        if f.kind == DOUBLE:
            return T.DoubleType()
        if f.kind == BOOL:
            return T.BooleanType()
        if f.kind == TEXT:
            return S
        if f.kind == TEXT_LIST:
            return T.ArrayType(S)
        return T.StructType([T.StructField(m, T.DoubleType()) for m in f.members])

    @property
    def typed_schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, self.typed_type(f)) for f in self.fields])

    @property
    def scalar_fields(self) -> list[Field]:
        """Top-level number and boolean fields (the ones that can default)."""
        return [f for f in self.fields if f.kind in (INT, DOUBLE, BOOL)]


TICK = RecordLayout(
    (
        Field("tradable", BOOL),
        Field("mode", TEXT),
        Field("instrument_token", INT),
        Field("last_price", DOUBLE),
        Field("last_traded_quantity", INT),
        Field("average_traded_price", DOUBLE),
        Field("volume_traded", INT),
        Field("total_buy_quantity", INT),
        Field("total_sell_quantity", INT),
        Field("ohlc", OBJECT, ("open", "high", "low", "close")),
        Field("change", DOUBLE),
    )
)

SNAPSHOT = RecordLayout(
    (
        Field("token", INT),
        Field("last_price", DOUBLE),
        Field("ltp_change", DOUBLE),
        Field("last_trade_time", TEXT),
        Field("oi", INT),
        Field("oi_change", INT),
        Field("volume", INT),
        Field("is_liquid", BOOL),
        Field("liquidity_warnings", TEXT_LIST),
        Field("greeks_with_iv", OBJECT, ("theta", "delta", "gamma", "vega", "iv")),
    )
)

CONTRACT = RecordLayout(
    (
        Field("instrument_token", TEXT),
        Field("exchange", TEXT),
        Field("exchange_token", TEXT),
        Field("expiry", TEXT),
        Field("instrument_type", TEXT),
        Field("name", TEXT),
        Field("segment", TEXT),
        Field("strike", INT),
    )
)

# Column order of decoded tables (after the message coordinates).
TICK_COLUMNS = [
    "instrument_token", "tradable", "mode", "last_price", "last_traded_quantity", "average_traded_price",
    "volume_traded", "total_buy_quantity", "total_sell_quantity", "ohlc", "change",
]
SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT.fields]
CONTRACT_COLUMNS = [f.name for f in CONTRACT.fields]
COORDINATES = ["topic", "partition", "offset", "pos", "ts"]

NULL_VALUE, INVALID_JSON, WRONG_SHAPE, BAD_FIELD = "null_value", "invalid_json", "wrong_shape", "bad_field"

_JSON_LEADING_BRACKET = r"^[ \t\r\n]*\["
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _convert_field(raw: Column, f: Field, layout: RecordLayout) -> tuple[Column, Column]:
    """(valid, typed value) of one field given its raw text."""
    if f.kind == INT:
        return C.int_ok(raw), C.to_int(raw)
    if f.kind == DOUBLE:
        return C.double_ok(raw), C.to_double(raw)
    if f.kind == BOOL:
        return C.bool_ok(raw), C.to_bool(raw)
    if f.kind == TEXT:
        return F.lit(True), C.sent_text(raw)
    if f.kind == TEXT_LIST:
        ok = raw.isNull() | C.is_array_text(raw)
        return ok, F.when(C.is_array_text(raw), F.transform(F.from_json(raw, T.ArrayType(S)), C.sent_text))
    # Nested object of numbers: absent members are 0.
    ok = raw.isNull() | _all([C.double_ok(raw[m]) for m in f.members])
    typed = F.when(raw.isNotNull(), F.struct(*[C.to_double(raw[m]).alias(m) for m in f.members]))
    return ok, typed.cast(layout.typed_type(f))


def _all(cols: list[Column]) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out & c
    return out


# Spellings that are valid beyond doubt; an integer of nine digits fits 32 bits.
_PLAIN = {
    INT: r"[+-]?[0-9]{1,9}+(?:[.][0-9]*+)?+",
    DOUBLE: r"[+-]?(?:[0-9]++(?:[.][0-9]*+)?+|[.][0-9]++)(?:[eE][+-]?[0-9]++)?+",
    BOOL: "(?:true|false)",
}


def _plainly_ok(rec: Column, layout: RecordLayout) -> Column:
    """True when all numbers and booleans of a raw record have plain spellings.

    They are joined and matched at once, which is much faster than one by one.
    The pattern has as many values as there are fields, so a separator within a
    field cannot match."""
    values = [(rec[f.name], f.kind) for f in layout.scalar_fields]
    values += [(rec[f.name][m], DOUBLE) for f in layout.fields if f.kind == OBJECT for m in f.members]
    joined = F.concat_ws(";", *[F.coalesce(raw, F.lit("true" if kind == BOOL else "0")) for raw, kind in values])
    plain = joined.rlike("^" + ";".join(_PLAIN[kind] for _, kind in values) + r"\z")
    lists = [F.coalesce(C.is_array_text(rec[f.name]), F.lit(True)) for f in layout.fields if f.kind == TEXT_LIST]
    return _all([plain, *lists])


def _record_ok(rec: Column, layout: RecordLayout) -> Column:
    """True when every field of a raw record is valid (NULL record: false)."""
    oks = [F.coalesce(_convert_field(rec[f.name], f, layout)[0], F.lit(False)) for f in layout.fields
           if f.kind != TEXT]
    return rec.isNotNull() & (_plainly_ok(rec, layout) | _all(oks))


def _typed_columns(rec: Column, layout: RecordLayout) -> list[Column]:
    """Typed fields of a raw record that is known to be valid."""
    return [_convert_field(rec[f.name], f, layout)[1].alias(f.name) for f in layout.fields]


def _typed_record(raw: Column, layout: RecordLayout) -> Column:
    """A raw record with typed fields; what is absent or null stays null."""
    typed = {f: _convert_field(raw[f.name], f, layout)[1] for f in layout.fields}
    return F.struct(*[F.when(raw[f.name].isNotNull(), value).alias(f.name) for f, value in typed.items()])


def _filled_columns(rec: Column, layout: RecordLayout) -> list[Column]:
    """Fields of a typed record with the defaults of absent numbers and booleans."""
    def filled(f: Field) -> Column:
        value = rec[f.name]
        if f.kind == OBJECT:
            return F.when(value.isNotNull(), F.struct(*[F.coalesce(value[m], F.lit(0.0)).alias(m) for m in f.members])).cast(layout.typed_type(f))
        return F.coalesce(value, F.lit({INT: 0, DOUBLE: 0.0, BOOL: False}[f.kind])) if f in layout.scalar_fields else value

    return [filled(f).alias(f.name) for f in layout.fields]


def _read_typed(text: Column, layout: RecordLayout) -> Column:
    """An object of typed records, ``m``.  ``odd`` is null only if Spark could
    read every value as its field's type."""
    schema = T.StructType([T.StructField("m", T.MapType(S, layout.typed_schema)), T.StructField("odd", S)])
    return F.from_json(F.concat(F.lit('{"m":'), text, F.lit("}")), schema, _STRICT | {"columnNameOfCorruptRecord": "odd"})


def _dedupe_entries(m: Column) -> Column:
    """Entries of a parsed JSON object: a repeated key keeps its last value at
    the position of its first occurrence."""
    keys = F.map_keys(m)
    distinct = F.array_distinct(keys)
    entries = F.map_entries(m)
    resolved = F.transform(
        distinct,
        lambda k: F.struct(
            k.alias("key"),
            F.element_at(F.filter(entries, lambda e: e["key"] == k), -1)["value"].alias("value"),
        ),
    )
    return F.when(F.size(keys) == F.size(distinct), entries).otherwise(resolved)


def _objects_ok(text: Column, layout: RecordLayout) -> Column:
    """True when each record that counts has objects for its nested fields.

    Spark reads anything else there as null.  A payload that may hold such a
    value is therefore read again, with these fields as text."""
    as_text = T.StructType([T.StructField(name, S) for name in layout.nested])
    entries = _dedupe_entries(F.from_json(text, T.MapType(S, as_text), _STRICT))
    fine = lambda e: _all([e["value"][name].isNull() | C.is_object_text(e["value"][name]) for name in layout.nested])
    return ~text.rlike(layout.mistyped_object) | F.coalesce(F.forall(entries, fine), F.lit(True))


def not_json(text: Column, entries: Column) -> Column:
    """True unless ``text`` is exactly one well-formed JSON value.

    The length shows text after the value; quotes and numbers that the strict
    parser refused are told from a wrong shape by parsing once more."""
    listed = F.concat(F.lit("["), text, F.lit("]"))
    alone = F.coalesce(F.json_array_length(listed) == 1, F.lit(False))
    return ~alone | (entries.isNull() & F.from_json(listed, T.ArrayType(S), _STRICT).isNull())


def _carried(df: DataFrame) -> list[str]:
    """The batch that delivered a message passes through to its records."""
    return [c for c in df.columns if c == "batch"]


def _with_reason(df: DataFrame, reason: Column, entries: Column) -> DataFrame:
    """Attach ``reason`` and ``entries`` behind a generator.  Spark would otherwise push a
    later filter on ``reason`` below the projection, inlining (and so
    repeating) the whole parse in the filter and in the projection."""
    return df.select(
        "topic", "partition", "offset", "ts", *_carried(df),
        F.inline(F.array(F.struct(reason.alias("reason"), entries.alias("entries")))),
    )


def _object_messages(messages: DataFrame, layout: RecordLayout) -> DataFrame:
    """Parse messages whose payload is an object of records."""
    if "entries" in messages.columns:
        return messages
    value, text, typed = F.col("value"), F.col("text"), F.col("typed")
    carried = ["topic", "partition", "offset", "ts", "value", *_carried(messages)]
    messages = messages.withColumnRenamed("timestamp", "ts").select(*carried, _read_typed(value.cast("string"), layout).alias("read"))
    plain = F.col("read.odd").isNull() & F.forall(F.map_values("read.m"), lambda record: record.isNotNull())
    messages = messages.select(*carried, F.when(plain, _dedupe_entries(F.col("read.m"))).alias("typed"))
    # The rest is for the other messages; for plain ones all of it is null.
    # Columns of their own, so that the marks are set once for all that reads them.
    sent = F.when(typed.isNull(), value.cast("string"))
    messages = messages.withColumn("simple", C.holds_no_marks(sent) & ~sent.rlike(layout.uncommon))
    messages = messages.withColumn("text", C.mark_or_quote(sent, F.col("simple")))
    raw = layout.raw_schema
    fast = F.from_json(text, T.MapType(S, raw), _STRICT)
    # Second parse only for rows whose fast parse failed: entries as raw text,
    # each entry parsed alone; a non-object entry becomes NULL.
    slow = F.transform_values(
        F.from_json(text, T.MapType(S, S), _STRICT),
        lambda k, v: F.when(C.is_object_text(v), F.from_json(v, raw, _STRICT)),
    )
    is_object = F.json_object_keys(text).isNotNull()
    parsed = F.coalesce(fast, F.when(is_object, slow))

    df = messages.select(*carried, "typed", "text", "simple", parsed.alias("m"))
    df = df.select(*carried, "typed", "text", "simple", _dedupe_entries(F.col("m")).alias("entries"))
    reason = (
        F.when(value.isNull(), F.lit(NULL_VALUE))
        .when(~F.is_valid_utf8(value), F.lit(INVALID_JSON))
        .when(typed.isNotNull(), F.when(not_json(value.cast("string"), typed), F.lit(INVALID_JSON)))
        .when(not_json(text, F.col("entries")), F.lit(INVALID_JSON))
        .when(F.col("entries").isNull(), F.lit(WRONG_SHAPE))
        .when(F.exists("entries", lambda e: e["value"].isNull()), F.lit(WRONG_SHAPE))
        .when(~(F.col("simple") | _objects_ok(text, layout)), F.lit(BAD_FIELD))
        .when(~F.forall("entries", lambda e: _record_ok(e["value"], layout)), F.lit(BAD_FIELD))
    )
    others = F.transform("entries", lambda e: F.struct(e["key"].alias("key"), _typed_record(e["value"], layout).alias("value")))
    return _with_reason(df, reason, F.coalesce(typed, others))


def _array_messages(messages: DataFrame, layout: RecordLayout) -> DataFrame:
    """Parse messages whose payload is an array of records."""
    if "entries" in messages.columns:
        return messages
    value = F.col("value")
    text = C.mark_types(value.cast("string"), numbers="instrument_token")
    raw = layout.raw_schema
    is_array = text.rlike(_JSON_LEADING_BRACKET)
    fast = F.from_json(text, T.ArrayType(raw), _STRICT)
    slow = F.transform(
        F.from_json(text, T.ArrayType(S), _STRICT), lambda v: F.when(C.is_object_text(v), F.from_json(v, raw, _STRICT))
    )
    parsed = F.when(is_array, F.coalesce(fast, slow))
    df = messages.select(
        "topic", "partition", "offset", F.col("timestamp").alias("ts"), "value", *_carried(messages), parsed.alias("entries")
    )
    reason = (
        F.when(value.isNull(), F.lit(NULL_VALUE))
        .when(~F.is_valid_utf8(value), F.lit(INVALID_JSON))
        .when(not_json(text, F.col("entries")), F.lit(INVALID_JSON))
        .when(F.col("entries").isNull(), F.lit(WRONG_SHAPE))
        .when(F.exists("entries", lambda e: e.isNull()), F.lit(WRONG_SHAPE))
        .when(~F.forall("entries", lambda e: _record_ok(e, layout)), F.lit(BAD_FIELD))
    )
    return _with_reason(df, reason, F.col("entries"))


def parse_ticks(messages: DataFrame) -> DataFrame:
    """Message-level parse of the tick feed: coordinates, ``reason`` (NULL when
    accepted) and the ``entries`` (key and typed record, in document order; a field
    that is absent or null is null).

    Every parser and decoder also takes messages that were parsed before, so
    that jobs which need both records and rejections can store the parse."""
    return _object_messages(messages, TICK)


def parse_snapshots(messages: DataFrame) -> DataFrame:
    return _object_messages(messages, SNAPSHOT)


def parse_contracts(messages: DataFrame) -> DataFrame:
    return _array_messages(messages, CONTRACT)


def only_fields(parsed: DataFrame, *names: str) -> DataFrame:
    """A parsed tick or snapshot feed with only the named fields of its records,
    which take less to store.  Decoders then give these fields alone."""
    kept = lambda e: F.struct(e["key"].alias("key"), F.struct(*[e["value"][name].alias(name) for name in names]).alias("value"))
    return parsed.withColumn("entries", F.transform("entries", kept))


def _explode_records(parsed: DataFrame, layout: RecordLayout, columns: list[str], is_map: bool) -> DataFrame:
    """One row per record of each accepted message, typed.  Conversion runs
    after the explode, in generated code."""
    accepted = F.when(F.col("reason").isNull(), F.col("entries"))
    exploded = parsed.select("topic", "partition", "offset", "ts", *_carried(parsed), F.posexplode(accepted).alias("pos", "e"))
    if is_map:
        sent = parsed.schema["entries"].dataType.elementType["value"].dataType.names
        layout, columns = RecordLayout(tuple(f for f in layout.fields if f.name in sent)), [c for c in columns if c in sent]
    fields = _filled_columns(F.col("e")["value"], layout) if is_map else _typed_columns(F.col("e"), layout)
    typed = exploded.select(
        "topic", "partition", "offset", F.col("pos").cast("int").alias("pos"), "ts", *_carried(parsed), *fields
    )
    return typed.select(*COORDINATES, *columns, *_carried(parsed))


def decode_ticks(messages: DataFrame) -> DataFrame:
    """One typed row per tick of each accepted message.

    Replayed copies of a message are not removed here: candle aggregates are
    insensitive to them, and ``distinct_records`` removes them where needed."""
    return _explode_records(parse_ticks(messages), TICK, TICK_COLUMNS, True)


def decode_snapshots(messages: DataFrame) -> DataFrame:
    """One typed row per open-interest snapshot of each accepted message."""
    return _explode_records(parse_snapshots(messages), SNAPSHOT, SNAPSHOT_COLUMNS, True)


def decode_contracts(messages: DataFrame) -> DataFrame:
    """One typed row per contract record with a token, of each accepted message.

    A token sent as a JSON number is kept as its integer decimal text."""
    rows = _explode_records(parse_contracts(messages), CONTRACT, CONTRACT_COLUMNS, False)
    return rows.withColumn("instrument_token", C.integer_text(F.col("instrument_token"))).where(
        F.col("instrument_token").isNotNull()
    )


def distinct_records(records: DataFrame) -> DataFrame:
    """Records of replayed message copies counted once."""
    return records.dropDuplicates(["topic", "partition", "offset", "pos"])


def rejected(parsed: DataFrame) -> DataFrame:
    """Rejected messages of one parsed feed, with their reason."""
    return parsed.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "ts", "reason")


def defaulted_fields(parsed: DataFrame, layout: RecordLayout) -> DataFrame:
    """Per accepted message, and per top-level number or boolean field, the
    number of records in which it was absent or null (and so became 0 or
    false).  Contract records without a token do not count."""
    record = (lambda e: e) if layout is CONTRACT else (lambda e: e["value"])
    counts = lambda e: record(e)["instrument_token"].isNotNull() if layout is CONTRACT else F.lit(True)
    missing = lambda name: F.size(F.filter("entries", lambda e: counts(e) & record(e)[name].isNull())).cast("long")
    return parsed.where(F.col("reason").isNull()).select("topic", "partition", "offset", *[missing(f.name).alias(f.name) for f in layout.scalar_fields])
