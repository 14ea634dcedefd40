"""Parse CSV signal logs, either single-symbol logs or multi-symbol exports.

Spark's CSV reader cannot detect malformed quoting and applies one header to all files, so each file is split into
records with regular expressions. Quoted fields may contain line breaks, so each file is read whole by a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wickline.functions.scalars import DECIMAL_PATTERN, matches

_COLUMNS = "'timestamp', 'type', 'price', 'trigger'"
_LOG_NAME_SUFFIX = "'_signal_history'"
# A field is either quoted, with inner quotes doubled, or contains no quotes, commas or line breaks.
_CSV_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+'
_CSV_RECORD_PATTERN = rf"(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*+"
_LINE_END_PATTERN = r"(?:\r\n|\r|\n)"
_PRICE_PATTERN = f"{DECIMAL_PATTERN}|NaN|-?Infinity"


def _fields(record: str) -> str:
    """Build a SQL expression that splits a record into unquoted fields. Empty fields become null."""
    unquoted = """IF(startswith(field, '"'), replace(substring(field, 2, length(field) - 2), '""', '"'), field)"""
    raw_fields = (
        f"regexp_extract_all(concat({record}, ','), r'({_CSV_FIELD_PATTERN}),', 1)"
    )
    return f"""transform({raw_fields}, field -> IF(field IN ('', '""'), NULL, {unquoted}))"""


def parse_log_files(files: DataFrame) -> DataFrame:
    """Parse files into records numbered from 1, skipping files with an invalid header or any malformed quoting.

    ``files`` has ``file_name`` and ``content`` columns. ``is_entry`` marks records that match the header's field count
    and have a symbol. Other records keep their raw text in ``record``, except for blank records and the header.
    """
    normalized_content = "concat(IF(startswith(content, '\ufeff'), substring(content, 2), content), '\\n')"
    is_well_formed = matches("ended", f"(?:{_CSV_RECORD_PATTERN}{_LINE_END_PATTERN})*+")
    records = f"IF({is_well_formed}, regexp_extract_all(ended, r'({_CSV_RECORD_PATTERN}){_LINE_END_PATTERN}'), NULL)"
    # Fields to prepend to each record: none for an export, or the symbol from the file name for a single-symbol log.
    prefix_fields = f"""CASE {_fields("records[0]")}
        WHEN array('symbol', {_COLUMNS}) THEN array()
        WHEN array({_COLUMNS})
            THEN IF(contains(file_name, {_LOG_NAME_SUFFIX}), array(substring_index(file_name, {_LOG_NAME_SUFFIX}, 1)), NULL)
        END"""
    price = "get(fields, 3)"
    return (
        files.selectExpr("file_name", f"{normalized_content} AS ended")
        .selectExpr("file_name", f"{records} AS records")
        .withColumn("lead", expr(prefix_fields))
        .selectExpr(
            "file_name",
            "lead",
            "posexplode(IF(lead IS NULL, NULL, records)) AS (place, record)",
        )
        .withColumn("fields", expr(f"concat(lead, {_fields('record')})"))
        .withColumn(
            "is_entry", expr("place > 0 AND size(fields) = 5 AND fields[0] IS NOT NULL")
        )
        .selectExpr(
            "file_name",
            "place + 1 AS record_no",
            "is_entry",
            "IF(is_entry OR place = 0 OR record = '', NULL, record) AS record",
            "get(fields, 0) AS symbol",
            "get(fields, 1) AS ts_text",
            "get(fields, 2) AS signal_type",
            f"IF({matches(price, _PRICE_PATTERN)}, try_cast({price} AS DOUBLE), NULL) AS price",
            "get(fields, 4) AS trigger_text",
        )
    )
