"""Coercion of raw JSON field text into typed values.

Feed payloads are parsed with every scalar field typed as text, so a field
arrives as the JSON number's own spelling (``917.05``), the content of a JSON
string (``"2.5"`` becomes ``2.5``), ``true``/``false``, the raw text of a
nested object or array, or SQL NULL when the field is absent or JSON null.

The producers of these feeds send numbers either as JSON numbers or as numeric
text, and a consumer must accept both.  Missing numbers become 0 and missing
booleans false; anything else that is not a number (or boolean) makes the
record invalid, which the decoders turn into a rejected message.

Every helper returns a Column expression built from Spark built-ins, so the
checks run inside whole-stage code generation with no Python on executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number as a JSON number or as numeric text: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

INT_MIN = -2147483648
INT_MAX = 2147483647


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(raw: Column | str) -> Column:
    """True when the raw text spells a number (NULL stays NULL)."""
    return _as_col(raw).rlike(NUMBER_PATTERN)


def double_ok(raw: Column | str) -> Column:
    """A double field is valid when absent/null or numeric."""
    r = _as_col(raw)
    return r.isNull() | is_number_text(r)


def to_double(raw: Column | str) -> Column:
    """Typed double; absent or null is 0.0.  Only meaningful when ``double_ok``."""
    return F.coalesce(_as_col(raw).try_cast("double"), F.lit(0.0))


def _whole_part(raw: Column) -> Column:
    # Truncation toward zero of the parsed number, still as a double so that
    # out-of-range values can be tested before any narrowing cast.
    d = raw.try_cast("double")
    return F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d)).cast("double")


def int_ok(raw: Column | str) -> Column:
    """An integer field is valid when absent/null, or numeric with a whole part
    inside the 32-bit range."""
    r = _as_col(raw)
    w = _whole_part(r)
    return r.isNull() | (is_number_text(r) & (w >= F.lit(float(INT_MIN))) & (w <= F.lit(float(INT_MAX))))


def to_int(raw: Column | str) -> Column:
    """Typed int keeping the whole part; absent or null is 0.  Only meaningful
    when ``int_ok``: the guard keeps the narrowing cast from seeing
    out-of-range values under ANSI mode."""
    w = _whole_part(_as_col(raw))
    return F.when(w.between(float(INT_MIN), float(INT_MAX)), w.cast("int")).otherwise(F.lit(0))


def bool_ok(raw: Column | str) -> Column:
    r = _as_col(raw)
    return r.isNull() | r.isin("true", "false")


def to_bool(raw: Column | str) -> Column:
    """Typed boolean; absent or null is false."""
    return F.coalesce(_as_col(raw) == F.lit("true"), F.lit(False))


# Private characters that mark_types() puts before a value.
TEXT_MARK, NUMBER_MARK = "\ue000", "\ue001"


# Puts TEXT_MARK in front of a string that begins like an object or array.
_MARK = (r'([:,\[]\s*")(\s*[{\[])', f"$1{TEXT_MARK}$2")
# Puts quotes around a plain number or boolean.  -0 stays, since an integer loses its sign.
_QUOTE = (r'(?<=\w)(": ?)((?!-0[,}\s])-?(?:0|[1-9][0-9]{0,17}+)(?:[.][0-9]{1,17}+)?+|true|false)(?=[,}\s])', '$1"$2"')


def mark_types(payload: Column, numbers: str | None = None) -> Column:
    """Makes the JSON type of a value visible once it is read as text.

    A JSON string that begins like an object or array gets ``TEXT_MARK`` in
    front; with ``numbers``, a number in the field of that name becomes text
    after ``NUMBER_MARK``.  An unescaped quote after a colon, comma or bracket
    always opens a string, so nothing else can match."""
    marked = F.regexp_replace(payload, *_MARK)
    if numbers:
        marked = F.regexp_replace(marked, rf'("{numbers}"\s*:\s*)(-?[0-9][0-9.eE+-]*)', f'$1"{NUMBER_MARK}$2"')
    return marked


def holds_no_marks(payload: Column) -> Column:
    """True when no string in a payload needs a mark and none has escapes, so
    that a quote after a letter or digit always ends a string."""
    return ~(payload.contains("\\") | payload.contains('"{') | payload.contains('"[') | payload.contains('" '))


def mark_or_quote(payload: Column, simple: Column) -> Column:
    """Prepares an object of records for reading its values as text: sets the
    marks or, where ``simple`` says that there are none to set, puts numbers and
    booleans in quotes.  Spark's JSON reader takes strings as they are, but
    writes any other value anew to get its text, which is much slower."""
    return F.regexp_replace(payload, *[F.when(simple, F.lit(quote)).otherwise(F.lit(mark)) for mark, quote in zip(_MARK, _QUOTE)])


def sent_text(raw: Column | str) -> Column:
    """Text as it was sent, without the mark."""
    r = _as_col(raw)
    return F.when(r.startswith(TEXT_MARK), F.substring(r, 2, 2147483647)).otherwise(r)


def is_object_text(raw: Column | str) -> Column:
    """Whether a value read as text was a JSON object (Spark writes objects
    again with no leading white space, and strings like them are marked)."""
    return _as_col(raw).startswith("{")


def is_array_text(raw: Column | str) -> Column:
    return _as_col(raw).startswith("[")


def integer_text(raw: Column | str) -> Column:
    """Token text exactly as sent; a marked JSON number gives its whole part."""
    r = _as_col(raw)
    number = F.substring(r, 2, 2147483647)
    whole = F.substring_index(number.try_cast("decimal(38,6)").cast("string"), ".", 1)
    whole = F.when(number.rlike("^-?[0-9]+$"), number).otherwise(F.when(whole == "-0", "0").otherwise(whole))
    return F.when(r.startswith(NUMBER_MARK), whole).otherwise(sent_text(r))
