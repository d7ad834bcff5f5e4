"""Fixed schemas of the stored tables.

Tables are always read with these schemas so that a file with a drifting or inferred
type fails loudly instead of silently changing a query's result type.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _fields(*spec):
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


_QUOTE_HEAD = (
    ("pull_id", LongType()),
    ("row_pos", IntegerType()),
    ("symbol", StringType()),
    ("resolved_symbol", StringType()),
    ("contract_name", StringType()),
    ("option_type", StringType()),
    ("expiration_label", StringType()),
    ("download_ts", TimestampNTZType()),
    ("download_date", DateType()),
    ("source", StringType()),
    ("underlying_price", StringType()),
    ("market_notice", StringType()),
    ("strike", DoubleType()),
    ("last_price", DoubleType()),
    ("bid", DoubleType()),
    ("ask", DoubleType()),
    ("change", DoubleType()),
    ("pct_change", StringType()),
)
_QUOTE_TAIL = (
    ("open_interest", LongType()),
    ("implied_volatility", StringType()),
)

# Snapshot rows as scraped: volume is cumulative for the day.
OPTION_QUOTES = _fields(*_QUOTE_HEAD, ("cum_volume", LongType()), *_QUOTE_TAIL)

# Stored history: volume is the increment recorded for that pull.
QUOTE_HISTORY = _fields(*_QUOTE_HEAD, ("volume", LongType()), *_QUOTE_TAIL)

# Stored history as written by this library: the increment plus the cumulative value it
# came from, so a day's increments can be restated exactly. Files written without
# cum_volume read it as null.
STORED_HISTORY = _fields(*_QUOTE_HEAD, ("volume", LongType()), *_QUOTE_TAIL, ("cum_volume", LongType()))

CHAIN_PAGES = _fields(
    ("page_id", LongType()),
    ("pull_id", LongType()),
    ("symbol", StringType()),
    ("resolved_symbol", StringType()),
    ("download_ts", TimestampNTZType()),
    ("attempt", IntegerType()),
    ("requested_url", StringType()),
    ("landed_url", StringType()),
    ("expiration_key", StringType()),
    ("expiration_label", StringType()),
    ("html", StringType()),
)

FETCH_LOG = _fields(
    ("fetch_id", LongType()),
    ("pull_id", LongType()),
    ("symbol", StringType()),
    ("attempt", IntegerType()),
    ("requested_url", StringType()),
    ("landed_url", StringType()),
    ("lookup_result_url", StringType()),
    ("has_options", BooleanType()),
    ("fetched_at", TimestampNTZType()),
)

STAGE_TIMINGS = _fields(
    ("pull_id", LongType()),
    ("stage", StringType()),
    ("seconds", DoubleType()),
)

PULL_ARRIVALS = _fields(
    ("pull_id", LongType()),
    ("download_ts", TimestampNTZType()),
    ("arrived_ts", TimestampNTZType()),
)

INDEX_PAGES = _fields(
    ("page_id", LongType()),
    ("as_of", DateType()),
    ("fetched_at", TimestampNTZType()),
    ("html", StringType()),
)

SYMBOL_HISTORY = _fields(
    ("symbol", StringType()),
    ("as_of", DateType()),
    ("ord", LongType()),
)

EXPIRY_ENTRY = StructType(
    [StructField("key", StringType(), True), StructField("label", StringType(), True)]
)

EXPIRY_LISTS = _fields(
    ("symbol", StringType()),
    ("listed_on", DateType()),
    ("expiries", ArrayType(EXPIRY_ENTRY, True)),
)

TABLES = {
    "option_quotes": OPTION_QUOTES,
    "quote_history": QUOTE_HISTORY,
    "chain_pages": CHAIN_PAGES,
    "quote_pages": CHAIN_PAGES,
    "fetch_log": FETCH_LOG,
    "stage_timings": STAGE_TIMINGS,
    "pull_arrivals": PULL_ARRIVALS,
    "index_pages": INDEX_PAGES,
    "symbol_history": SYMBOL_HISTORY,
    "expiry_lists": EXPIRY_LISTS,
}
