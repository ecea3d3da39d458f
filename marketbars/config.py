"""Job parameters and their defaults."""

from __future__ import annotations

# Time zone whose local hour the windows follow.
DEFAULT_ZONE = "Asia/Singapore"

# Window widths, in minutes, that the candle and open-interest jobs run at by
# default.  The candle job has no 10-minute width.
CANDLE_WIDTHS = (1, 3, 5, 15, 30, 60)
OI_WIDTHS = (1, 3, 5, 10, 15, 30, 60)

# Event time a window stays open after its end, in seconds (streaming only).
GRACE_SECONDS = 5

# Raw feed tables, as landed from the broker: one row per broker record.
TICK_FEED = "tick_messages"
OI_FEED = "oi_messages"
SYMBOL_FEED = "symbol_messages"

# Topics that carry the feeds, as a stream of all of them names them.
TICK_TOPIC = "md.ticks.live"
OI_TOPIC = "md.options.greeks"
SYMBOL_TOPIC = "md.contracts.master"

# Log of the batches in which a consumer took the feeds.
DELIVERY_LOG = "deliveries"

# Value that a job publishes as ``windowType``.
WINDOW_TYPE = "minutes"

# Upper bound on the size of a contracts table that is still shipped to every
# executor as a broadcast; a larger table is joined by shuffle.
BROADCAST_MAX_BYTES = 256 * 2**20
