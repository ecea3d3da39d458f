"""Contract-derived text: expiry codes and trading symbols."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketbars.functions.windows import local_text

# An ISO-8601 instant with seconds, optional fraction and a zone designator;
# matched against the upper-cased expiry.
EXPIRY_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$"
)


def expiry_code(expiry: Column) -> Column:
    """'yyyyMMdd' of the expiry instant's UTC calendar date, or '' when the
    expiry is null, a plain date, or not a real date and time."""
    up = F.upper(expiry)
    instant = F.when(up.rlike(EXPIRY_INSTANT_PATTERN), up.try_cast("timestamp"))
    code = F.regexp_replace(F.substring(local_text(instant, "UTC"), 1, 10), "-", "")
    return F.coalesce(code, F.lit(""))


def trading_symbol(exchange: Column, name: Column, expiry: Column, strike: Column, instrument_type: Column) -> Column:
    """Exchange, name, expiry code, strike and type run together; null parts
    are left out, a strike of 0 is printed."""
    return F.concat_ws("", exchange, name, expiry_code(expiry), strike.cast("string"), instrument_type)


def trading_symbol_compat(exchange: Column, name: Column, expiry: Column, strike: Column, instrument_type: Column) -> Column:
    """As ``trading_symbol``, but a null exchange, name or type is written as
    the text 'null', as the original service published it."""
    def n(c: Column) -> Column:
        return F.coalesce(c, F.lit("null"))

    return F.concat(n(exchange), n(name), expiry_code(expiry), F.coalesce(strike.cast("string"), F.lit("null")), n(instrument_type))
