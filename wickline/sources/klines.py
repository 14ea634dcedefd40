"""Decode exchange poll responses: JSON arrays of the latest klines, oldest first, with the last one still open."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, sha2

from wickline.functions.scalars import DECIMAL_PATTERN, is_finite, matches
from wickline.operators.bars import OHLCV_COLUMNS
from wickline.operators.joins import attach
from wickline.session import ensure_parallelism
from wickline.sources.scratch import checkpoint

# A kline has 12 fields. The first six are its open time in epoch milliseconds and its OHLCV values.
_KLINE_FIELD_COUNT = 12
KLINE_COLUMNS = ("millis", *OHLCV_COLUMNS)
# The years 1 to 9999, in epoch milliseconds.
_FIRST_MILLIS = -62_135_596_800_000
_LAST_MILLIS = 253_402_300_799_999

# Spark's JSON reader stops after the first value. To detect trailing content, wrap the payload in an array and require
# the next element to be a sentinel that the payload cannot forge: its own hash.
_PARSED_PAYLOAD = """from_json(concat('[', payload, ', [["', seal, '"]]]'), 'array<array<array<string>>>',
    map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"""

# A cast alone would also accept strings like '1f' or ' 1'.
_NUMERIC_FIELDS_TEXT = (
    "concat("
    + ", ',', ".join(f"kline[{index}]" for index in range(len(KLINE_COLUMNS)))
    + ")"
)
_ARE_DECIMALS = matches(
    _NUMERIC_FIELDS_TEXT, ",".join([DECIMAL_PATTERN] * len(KLINE_COLUMNS))
)
_BAR_CASTS = ", ".join(
    f"try_cast(kline[{index}] AS DOUBLE) AS {name}"
    for index, name in enumerate(KLINE_COLUMNS)
)
_TYPED_KLINES = f"""transform(IF(get(parsed, 1) = array(array(seal)), parsed[0], NULL),
    kline -> IF(size(kline) = {_KLINE_FIELD_COUNT} AND {_ARE_DECIMALS}, struct({_BAR_CASTS}), NULL))"""

# Every kline must be a valid bar, and open times must be strictly increasing. SQL lambdas are interpreted, so use
# whole-array functions where possible.
_IS_VALID_POLL = f"""size(klines) >= 2
    AND array_min(klines.low) > 0 AND {is_finite("array_max(klines.high)")}
    AND array_min(klines.volume) >= 0 AND {is_finite("array_max(klines.volume)")}
    AND array_min(klines.millis) >= {_FIRST_MILLIS} AND array_max(klines.millis) <= {_LAST_MILLIS}
    AND klines.millis = array_distinct(sort_array(try_cast(klines.millis AS ARRAY<BIGINT>)))
    AND forall(klines, bar -> bar.millis IS NOT NULL
        AND bar.low <= bar.open AND bar.open <= bar.high AND bar.low <= bar.close AND bar.close <= bar.high)"""


def decode_polls(polls: DataFrame, each_once: bool = False) -> DataFrame:
    """Parse each poll into typed ``klines``, deduplicating the polls first if ``each_once`` is set.

    Any validation failure makes ``klines`` null, and only then is the raw ``payload`` kept.
    Parsing is the expensive part of every poll job, so cache or stage the result before filtering it.
    """
    partitioned_polls = ensure_parallelism(polls, "poll_id")
    return (
        (
            _deduplicate_polls(partitioned_polls, polls.select("poll_id"))
            if each_once
            else partitioned_polls
        )
        .withColumn("seal", sha2("payload", 256))
        .withColumn("parsed", expr(_PARSED_PAYLOAD))
        .withColumn("klines", expr(_TYPED_KLINES))
        .withColumn("is_usable", expr(_IS_VALID_POLL))
        .selectExpr(
            "poll_id",
            "symbol",
            "polled_at",
            "IF(is_usable, klines, NULL) AS klines",
            "IF(is_usable, NULL, payload) AS payload",
        )
    )


def _deduplicate_polls(polls: DataFrame, poll_ids: DataFrame) -> DataFrame:
    """Deduplicate polls. Duplicates are detected from ``poll_ids`` alone, so only their payloads are shuffled."""
    duplicate_ids = checkpoint(
        poll_ids.groupBy("poll_id").count().filter("count > 1").drop("count")
    )
    join_duplicates = partial(
        attach,
        polls,
        duplicate_ids,
        ["poll_id"],
        spread_by=None,
        lookup_rows=duplicate_ids.count(),
    )
    return join_duplicates("left_anti").unionByName(
        join_duplicates("left_semi").distinct()
    )


def usable_polls(decoded_polls: DataFrame) -> DataFrame:
    """Return valid polls, deduplicated and partitioned by ``poll_id``. Trim long kline arrays before calling this."""
    return (
        decoded_polls.filter("klines IS NOT NULL")
        .drop("payload")
        .dropDuplicates(["poll_id"])
    )


def unusable_polls(decoded_polls: DataFrame) -> DataFrame:
    """Return invalid polls with their raw payloads, deduplicated by ``poll_id``."""
    return (
        decoded_polls.filter("klines IS NULL")
        .drop("klines")
        .dropDuplicates(["poll_id"])
    )


def explode_klines(decoded_polls: DataFrame) -> DataFrame:
    """Return one row per kline, numbered within its poll.

    ``bars_after`` is 0 for the bar that is still open and 1 for the last closed bar.
    """
    # For an inner explode, Spark would add a filter that parses every payload again.
    klines = decoded_polls.selectExpr(
        "poll_id",
        "symbol",
        "polled_at",
        "size(klines) AS kline_count",
        "posexplode_outer(klines) AS (bar_no, bar)",
    )
    return klines.filter("bar_no IS NOT NULL").selectExpr(
        "poll_id",
        "bar_no",
        "symbol",
        "polled_at",
        "timestamp_millis(bigint(bar.millis)) AS ts",
        *(f"bar.{name}" for name in OHLCV_COLUMNS),
        "kline_count - 1 - bar_no AS bars_after",
    )
