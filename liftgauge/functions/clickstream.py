"""Clickstream constants and column expressions: event types, experiment arms, ids, dates and product keywords.

Dates are computed arithmetically from epoch milliseconds, so results are independent of the Spark session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    date_from_unix_date,
    floor,
    get,
    lit,
    md5,
    pmod,
    substring,
    when,
)
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

# Schema of the raw clickstream.
ACTION_SCHEMA = StructType(
    [
        StructField("timestamp_ms", LongType()),
        StructField("visitorid", LongType()),
        StructField("event_type", StringType()),
        StructField("itemid", LongType()),
        StructField("transactionid", LongType()),
        StructField("delivered_on", DateType()),
    ]
)

# Recognized event types, matched exactly. Any other type only keeps a session alive.
VIEW = "view"
CART = "addtocart"
PURCHASE = "transaction"

ARMS = ["control", "treatment"]

# Tracked search keywords. Order matters: category ids map to them by index.
KEYWORDS = ["fashion", "elektronik", "kosmetik", "makanan", "gadget"]

# Renames applied to the export's id columns on load.
EVENT_COLUMN_RENAMES = {
    "visitorid": "user_id",
    "itemid": "item_id",
    "transactionid": "transaction_id",
}

# Deduplication key: rows that match on these columns are the same event, even across deliveries.
EVENT_KEY = ["user_id", "timestamp_ms", "event_type", "item_id", "transaction_id"]

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS


def is_treatment(user_id_col: str = "user_id") -> Column:
    """Return true if the hex MD5 of the decimal user id starts with 8 to f, giving a deterministic 50/50 split."""
    return md5(col(user_id_col).cast("string")) >= "8"


def experiment_variant(user_id_col: str = "user_id") -> Column:
    """Return the name of the user's experiment arm."""
    return when(is_treatment(user_id_col), "treatment").otherwise("control")


def event_id() -> Column:
    """Build the event id. It excludes the transaction id, so retries of a payment share the same event id."""
    return concat_ws("_", "user_id", "timestamp_ms", "item_id", "event_type")


def md5_mod(text: Column, modulus: int) -> Column:
    """Return the MD5 of ``text``, interpreted as an unsigned 128-bit integer, modulo ``modulus``.

    Spark has no 128-bit numeric type, so the digest is reduced in two halves. ``conv`` parses each half as a signed
    long, and flipping the sign bit turns that into the unsigned value minus 2^63.
    """
    if not 0 < modulus <= 2**31:
        raise ValueError(f"The modulus must be between 1 and 2**31, not {modulus}.")
    digest = md5(text)
    halves = (
        conv(substring(digest, start, 16), 16, -10).cast("long") for start in (1, 17)
    )
    high, low = (
        pmod(half.bitwiseXOR(-(2**63)), lit(modulus)) + 2**63 % modulus
        for half in halves
    )
    return (high * (2**64 % modulus) + low) % modulus


def utc_date(epoch_ms_col: str) -> Column:
    """Convert a column of epoch milliseconds to a UTC date. Out-of-range values become null."""
    return date_from_unix_date(floor(col(epoch_ms_col) / DAY_MS).try_cast("int"))


def category_keyword(category_id_col: str = "category_id") -> Column:
    """Map a category id to a search keyword, modulo the keyword count. Negative remainders map to the last keyword."""
    return coalesce(
        get(lit(KEYWORDS), (col(category_id_col) % len(KEYWORDS)).cast("int")),
        lit(KEYWORDS[-1]),
    )
