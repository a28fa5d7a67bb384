"""Schemas of the tables the library reads and the reports it writes.

Identifiers, names and days are text and are never parsed: a day is the
text ``yyyyMMdd`` and compares in text order.
"""

from pyspark.sql.types import (
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The nine positional fields of a log line, in file order.
LOG_FIELDS: tuple[str, ...] = (
    "id",
    "advertiser_id",
    "duration",
    "position",
    "area_id",
    "terminal_id",
    "view_type",
    "device_id",
    "date",
)

# Parsed log events: the nine fields plus the daily file each came from.
AD_LOG = _schema(
    ("id", StringType()),
    ("advertiser_id", StringType()),
    ("duration", StringType()),
    ("position", StringType()),
    ("area_id", StringType()),
    ("terminal_id", StringType()),
    ("view_type", IntegerType()),
    ("device_id", StringType()),
    ("date", StringType()),
    ("log_file", StringType()),
)

# Raw lines of daily log files, numbered from 1 within each file.
AD_LOG_LINES = _schema(("log_file", StringType()), ("line_no", LongType()), ("value", StringType()))

# Pre-aggregated daily counts, one row per log split and day.
DAILY_PARTIALS = _schema(
    ("split_id", LongType()),
    ("date", StringType()),
    ("pv", LongType()),
    ("click", LongType()),
    ("click_rate", FloatType()),
)

# The area name lookup in file order; a later line renames an area.
AREA_INFO = _schema(("area_id", StringType()), ("area_name", StringType()), ("line_no", LongType()))

# Lines of the daily area metrics and area user-count report files.
REPORT_LINES = _schema(("src_file", StringType()), ("line_no", LongType()), ("value", StringType()))

# The typed log table loaded from raw lines: file and line number, then the
# nine fields.
INGESTED_LOG = _schema(
    ("log_file", StringType()),
    ("line_no", LongType()),
    *[(f.name, f.dataType) for f in AD_LOG.fields if f.name != "log_file"],
)

TABLE_SCHEMAS: dict[str, StructType] = {
    "ad_log": AD_LOG,
    "ad_log_lines": AD_LOG_LINES,
    "daily_partials": DAILY_PARTIALS,
    "area_info": AREA_INFO,
    "report_lines": REPORT_LINES,
}

# The area reports that one step saves as text and the next reads back.
AREA_REPORT = _schema(
    ("date", StringType()), ("area_id", StringType()), ("pv", LongType()), ("click", LongType()), ("user_count", LongType())
)
NAMED_AREA_REPORT = _schema(*[(f.name.replace("area_id", "area_name"), f.dataType) for f in AREA_REPORT.fields])
AREA_RANKING = _schema(("date", StringType()), ("rank", IntegerType()), *[(f.name, f.dataType) for f in NAMED_AREA_REPORT.fields[1:]])

DAILY_METRICS = _schema(
    ("date", StringType()), ("pv", LongType()), ("click", LongType()), ("click_rate", FloatType())
)
