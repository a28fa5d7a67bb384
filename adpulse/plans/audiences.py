"""Reports about devices: whom an advertiser reaches, how often, and whether
they come back; and the log without repeated events or stray spellings.

Text is compared exactly, and an empty device or advertiser is a value like
any other.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.operators import aggregates as agg
from adpulse.operators.filters import advertiser_rows
from adpulse.plans.log_reports import DEFAULT_ADVERTISER
from adpulse.sinks.text import refuse_input_overlap, write_tsv
from adpulse.sources.tables import read_table

# What makes two log rows the same event: all fields of the line, not its file.
EVENT_FIELDS = ("id", "advertiser_id", "duration", "position", "area_id", "terminal_id", "view_type", "device_id", "date")

# Rows that one task compares for repeated events, until that takes too many
# tasks: for up to 200, Spark's shuffle writes rows straight to disk; for more,
# it first gathers those of a whole file split in memory.
TASK_ROWS = 250_000
MAX_TASKS = 200


def advertiser_audience_overlap(spark: SparkSession, data_dir: str, advertiser: str = DEFAULT_ADVERTISER) -> DataFrame:
    """Advertisers that reach the same devices as one advertiser, with the
    devices they share and the size of their own audience."""
    reached = read_table(spark, data_dir, "ad_log").select("advertiser_id", "device_id").distinct()
    own = reached.where(F.col("advertiser_id") == advertiser).select("device_id", F.lit(True).alias("shared"))
    others = reached.where(F.col("advertiser_id") != advertiser).join(own, "device_id", "left")
    counts = others.groupBy("advertiser_id").agg(F.count("shared").alias("shared_devices"), F.count(F.lit(1)).alias("devices"))
    return counts.where("shared_devices > 0")


ADVERTISER_AUDIENCE_OVERLAP_SQL = """WITH reached AS (SELECT DISTINCT advertiser_id, device_id FROM ad_log)
SELECT o.advertiser_id, CAST(count(a.device_id) AS BIGINT) AS shared_devices, CAST(count(*) AS BIGINT) AS devices
FROM reached o LEFT JOIN (SELECT device_id FROM reached WHERE advertiser_id = 'larkspur') a ON a.device_id = o.device_id
WHERE o.advertiser_id <> 'larkspur' GROUP BY o.advertiser_id HAVING count(a.device_id) > 0"""


def advertiser_reach_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many devices saw each advertiser's ads once, twice and so on, and
    how often those devices clicked."""
    seen = agg.metric_counts(read_table(spark, data_dir, "ad_log"), ("advertiser_id", "device_id")).where("pv > 0")
    return seen.groupBy("advertiser_id", F.col("pv").alias("frequency")).agg(
        F.count(F.lit(1)).alias("devices"), F.sum("click").alias("click")
    )


ADVERTISER_REACH_FREQUENCY_SQL = """SELECT advertiser_id, frequency, CAST(count(*) AS BIGINT) AS devices, CAST(sum(click) AS BIGINT) AS click
FROM (SELECT advertiser_id, CAST(count_if(view_type = 1) AS BIGINT) AS frequency, count_if(view_type = 2) AS click
      FROM ad_log GROUP BY advertiser_id, device_id)
WHERE frequency > 0 GROUP BY advertiser_id, frequency"""


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices by the day they were first seen, and how many of them were
    seen on each later day.

    The log is shuffled once, by device; what a device brings along is its
    set of days.
    """
    days = read_table(spark, data_dir, "ad_log").groupBy("device_id").agg(
        F.min("date").alias("first_date"), F.collect_set("date").alias("dates")
    )
    seen = days.select("first_date", F.explode("dates").alias("date")).groupBy("first_date", "date").agg(F.count(F.lit(1)).alias("devices"))
    new = F.max(F.when(F.col("date") == F.col("first_date"), F.col("devices"))).over(Window.partitionBy("first_date"))
    return seen.withColumn("new_devices", new)


DEVICE_RETENTION_SQL = """WITH f AS (SELECT device_id, min(date) AS first_date FROM ad_log GROUP BY device_id),
 n AS (SELECT first_date, count(*) AS new_devices FROM f GROUP BY first_date)
SELECT f.first_date, l.date, CAST(count(DISTINCT l.device_id) AS BIGINT) AS devices, CAST(any_value(n.new_devices) AS BIGINT) AS new_devices
FROM ad_log l JOIN f ON f.device_id = l.device_id JOIN n ON n.first_date = f.first_date GROUP BY f.first_date, l.date"""


def unmatched_click_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per advertiser and day, and how many of them came from devices
    that had not been shown the advertiser's ads by that day.

    Events are first counted by device and day, so a busy device reaches the
    comparison with its impressions as one row for each day.
    """
    daily = agg.metric_counts(read_table(spark, data_dir, "ad_log"), ("advertiser_id", "device_id", "date")).where("pv > 0 OR click > 0")
    first_shown = F.min(F.when(F.col("pv") > 0, F.col("date"))).over(Window.partitionBy("advertiser_id", "device_id"))
    clicked = daily.withColumn("first_shown", first_shown).where("click > 0")
    unmatched = F.when(F.col("first_shown") <= F.col("date"), 0).otherwise(F.col("click"))
    return clicked.groupBy("advertiser_id", "date").agg(F.sum("click").alias("click"), F.sum(unmatched).alias("unmatched_click"))


UNMATCHED_CLICK_REPORT_SQL = """SELECT advertiser_id, date, CAST(count(*) AS BIGINT) AS click,
       CAST(count(*) FILTER (WHERE NOT shown) AS BIGINT) AS unmatched_click
FROM (SELECT c.advertiser_id, c.date, EXISTS (
        SELECT 1 FROM ad_log i WHERE i.view_type = 1 AND i.device_id = c.device_id
          AND i.advertiser_id = c.advertiser_id AND i.date <= c.date) AS shown
      FROM ad_log c WHERE c.view_type = 2)
GROUP BY advertiser_id, date"""


def deduplicated_ad_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log with one row for each event, however often it was shipped.

    Rows equal in all fields of the log line are one event. ``log_file`` is
    the least of its files, ``copies`` the number of its rows.

    Few events repeat, so rows are shuffled as they are read: combining them
    before would sort every file split in memory. Only events with too many
    copies for one task are combined where they are read.
    """
    log = read_table(spark, data_dir, "ad_log")
    tasks = min(log.count() // TASK_ROWS + 1, MAX_TASKS)
    bucket = F.pmod(F.xxhash64(*EVENT_FIELDS), F.lit(1 << 16)).alias("bucket")
    crowded = F.broadcast(log.groupBy(bucket).count().where(F.col("count") > TASK_ROWS).select("bucket"))
    rows = log.select("*", bucket)
    few = rows.join(crowded, "bucket", "left_anti").select(*EVENT_FIELDS, "log_file", F.lit(1).cast("long").alias("copies"))
    many = rows.join(crowded, "bucket", "left_semi").groupBy(*EVENT_FIELDS, "log_file").agg(F.count(F.lit(1)).alias("copies"))
    events = few.union(many).repartition(tasks, *EVENT_FIELDS).groupBy(*EVENT_FIELDS)
    return events.agg(F.min("log_file").alias("log_file"), F.sum("copies").alias("copies"))


DEDUPLICATED_AD_LOG_SQL = f"""SELECT {', '.join(EVENT_FIELDS)}, min(log_file) AS log_file, CAST(count(*) AS BIGINT) AS copies
FROM ad_log GROUP BY {', '.join(EVENT_FIELDS)}"""


def write_deduplicated_ad_log(spark: SparkSession, data_dir: str, out: str) -> None:
    """Write the log without repeated events as table ``ad_log`` of the new
    data folder ``out``, from which all log reports can run."""
    events = deduplicated_ad_log(spark, data_dir)
    refuse_input_overlap(events, out)
    events.write.parquet(f"{out.rstrip('/')}/ad_log.parquet")


def retargeting_audience(spark: SparkSession, data_dir: str, advertiser: str = DEFAULT_ADVERTISER) -> DataFrame:
    """Devices that were shown an advertiser's ads and never clicked one, with
    their impressions and the last day of these."""
    events = advertiser_rows(read_table(spark, data_dir, "ad_log"), advertiser).where("view_type IN (1, 2)")
    devices = events.groupBy("device_id").agg(agg.impressions(), agg.clicks(), F.max("date").alias("last_date"))
    return devices.where("click = 0").select("device_id", "pv", "last_date")


RETARGETING_AUDIENCE_SQL = """SELECT device_id, CAST(count(*) AS BIGINT) AS pv, max(date) AS last_date
FROM ad_log WHERE advertiser_id = 'larkspur' AND view_type = 1 AND device_id NOT IN (
  SELECT device_id FROM ad_log WHERE advertiser_id = 'larkspur' AND view_type = 2)
GROUP BY device_id"""


def write_retargeting_audience(spark: SparkSession, data_dir: str, out: str, advertiser: str = DEFAULT_ADVERTISER) -> None:
    """Write the devices as text, one per line, in place of the earlier list."""
    write_tsv(retargeting_audience(spark, data_dir, advertiser), out, ["device_id"])


def advertiser_click_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each advertiser's clicks next to those that its impressions would have
    brought at all advertisers' click rates on the same terminals and
    positions."""
    placement = ["terminal_id", "position"]
    own = agg.metric_counts(read_table(spark, data_dir, "ad_log"), ("advertiser_id", *placement)).where("pv > 0 OR click > 0")
    rates = own.groupBy(*placement).agg(F.try_divide(F.sum("click"), F.sum("pv")).alias("rate"))
    expected = F.sum(F.when(F.col("pv") > 0, F.col("pv") * F.col("rate")).otherwise(0.0)).alias("expected_click")
    return own.join(rates, placement).groupBy("advertiser_id").agg(F.sum("pv").alias("pv"), F.sum("click").alias("click"), expected)


def advertiser_name_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main spelling of every advertiser name: of those that differ only
    in the case of A to Z or in spaces, the one with the most rows (of
    several, the least in byte order)."""
    return main_names(read_table(spark, data_dir, "ad_log"))


def main_names(log: DataFrame) -> DataFrame:
    """``advertiser_id, main_name, rows`` for each spelling in a log."""
    plain = F.regexp_replace(F.expr("trim(BOTH ' ' FROM advertiser_id)"), " +", " ")
    same = F.translate(plain, ascii_uppercase, ascii_lowercase)
    names = log.groupBy("advertiser_id").agg(F.count(F.lit(1)).alias("rows"))
    by_use = Window.partitionBy(same).orderBy(F.desc("rows"), "advertiser_id")
    return names.select("advertiser_id", F.first("advertiser_id").over(by_use).alias("main_name"), "rows")


ADVERTISER_NAME_CLEANUP_SQL = """WITH n AS (
  SELECT advertiser_id, CAST(count(*) AS BIGINT) AS rows,
         translate(regexp_replace(trim(advertiser_id, ' '), ' +', ' ', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS same
  FROM ad_log GROUP BY advertiser_id)
SELECT advertiser_id, first_value(advertiser_id) OVER (PARTITION BY same ORDER BY rows DESC, advertiser_id) AS main_name, rows FROM n"""


def write_advertiser_name_cleanup(spark: SparkSession, data_dir: str, out: str) -> None:
    """Write the log with main names only, as table ``ad_log`` of the new data
    folder ``out``, from which all log reports can run."""
    log = read_table(spark, data_dir, "ad_log")
    refuse_input_overlap(log, out)
    named = log.join(main_names(log).select("advertiser_id", "main_name"), "advertiser_id")
    named.withColumn("advertiser_id", F.col("main_name")).select(*log.columns).write.parquet(f"{out.rstrip('/')}/ad_log.parquet")
