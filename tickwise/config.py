"""Names and defaults shared by every module."""

from __future__ import annotations

# The eight model features, in the order models expect them.
FEATURES = [
    "atr",
    "macd_line",
    "signal_line",
    "macd_hist",
    "return_pct",
    "upper_band",
    "lower_band",
    "sma",
]
TARGET = "adj_close"
PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close"]
BAR_COLUMNS = ["symbol", "ts", "open", "high", "low", "close", "adj_close", "volume"]

# Indicator defaults.
SMA_WINDOW = 20
BAND_WIDTH = 2.0
ATR_PERIOD = 14
MACD_SPANS = (12, 26, 9)
EMA_SPAN = 12

# Name and version of the served model in the model store.
SERVED_MODEL = "next_bar_price"
SERVED_VERSION = 2

# Series are cut into chunks of this many present prices per symbol, so one
# heavily traded symbol is spread over many tasks.  Each chunk carries a halo of
# earlier rows for its windows and recurrences.
CHUNK_PRESENT_ROWS = 250_000

# Rows are first counted per (symbol, day) to number them within a symbol.
NUMBERING_BLOCK_MICROS = 86_400 * 1_000_000

# Largest side, in rows, that may be broadcast to every executor.
BROADCAST_ROW_LIMIT = 200_000
