"""Open-interest position labels and sentiment sentences.

Both read the signs of a window's price change and open-interest change,
compared exactly with zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_BUILDUP = "LONG_BUILDUP"
SHORT_BUILDUP = "SHORT_BUILDUP"
SHORT_COVERING = "SHORT_COVERING"
LONG_UNWINDING = "LONG_UNWINDING"
NEUTRAL = "NEUTRAL"

# Sentiment sentences published with each window, keyed by the signs of
# (price change, open-interest change); every other combination gets the last.
SENTIMENT_BOTH_UP = "Bullish sentiment is strengthening as both price and open interest have risen."
SENTIMENT_PRICE_UP_OI_DOWN = (
    "Although the price is increasing, the decrease in open interest suggests a potential weakening of the "
    "trend as existing positions are closed."
)
SENTIMENT_PRICE_DOWN_OI_UP = (
    "Bearish sentiment is growing as the price falls alongside an increase in open interest, indicating new "
    "short positions."
)
SENTIMENT_BOTH_DOWN = "Bearish sentiment persists as both price and open interest have declined."
SENTIMENT_FLAT_PRICE_OI_UP = (
    "Despite minimal price movement, the increase in open interest hints at a potential reversal as new "
    "positions are established."
)
SENTIMENT_FLAT_PRICE_OI_DOWN = (
    "Consolidation continues with minimal price movement and a decrease in open interest as traders unwind "
    "their positions."
)
SENTIMENT_UNCLEAR = "No clear interpretation can be derived from the given changes."


def position_label(price_change: Column, oi_change: Column) -> Column:
    """Market-convention label: rising price with rising OI is long build-up,
    with falling OI short covering; falling price with rising OI is short
    build-up, with falling OI long unwinding; any zero change is neutral."""
    p, o = price_change, oi_change
    return (
        F.when((p > 0) & (o > 0), F.lit(LONG_BUILDUP))
        .when((p > 0) & (o < 0), F.lit(SHORT_COVERING))
        .when((p < 0) & (o > 0), F.lit(SHORT_BUILDUP))
        .when((p < 0) & (o < 0), F.lit(LONG_UNWINDING))
        .otherwise(F.lit(NEUTRAL))
    )


def position_label_compat(price_change: Column, oi_change: Column) -> Column:
    """The label as the original service published it: zero changes count as
    falls and the two short labels are exchanged."""
    p, o = price_change, oi_change
    return (
        F.when((p > 0) & (o > 0), F.lit(LONG_BUILDUP))
        .when((p > 0) & (o <= 0), F.lit(SHORT_BUILDUP))
        .when((o > 0) & (p <= 0), F.lit(SHORT_COVERING))
        .otherwise(F.lit(LONG_UNWINDING))
    )


def sentiment(price_change: Column, oi_change: Column) -> Column:
    p, o = price_change, oi_change
    return (
        F.when((p > 0) & (o > 0), F.lit(SENTIMENT_BOTH_UP))
        .when((p > 0) & (o < 0), F.lit(SENTIMENT_PRICE_UP_OI_DOWN))
        .when((p < 0) & (o > 0), F.lit(SENTIMENT_PRICE_DOWN_OI_UP))
        .when((p < 0) & (o < 0), F.lit(SENTIMENT_BOTH_DOWN))
        .when((p == 0) & (o > 0), F.lit(SENTIMENT_FLAT_PRICE_OI_UP))
        .when((p == 0) & (o < 0), F.lit(SENTIMENT_FLAT_PRICE_OI_DOWN))
        .otherwise(F.lit(SENTIMENT_UNCLEAR))
    )
