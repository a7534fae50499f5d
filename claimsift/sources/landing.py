"""Landing zone for raw claim files, partitioned by hour, with one message delivery per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    date_format,
    expr,
    floor,
    lit,
    make_dt_interval,
    replace,
    substring_index,
    to_timestamp,
    unix_seconds,
    when,
)

from claimsift.session import configure_json_parsing

_HOUR_FORMAT = "yyyy-MM-dd'T'HH"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def write_landing_files(messages: DataFrame, landing_dir: str) -> None:
    """Append each message payload as one line, partitioned by UTC publish hour."""
    line = col("payload").cast("string")
    for line_break in "\r\n":
        line = replace(line, lit(line_break), lit(" "))
    # Readers strip a file's leading BOM, making a malformed line valid. A space preserves it.
    line = when(line.startswith(_BYTE_ORDER_MARK), concat(lit(" "), line)).otherwise(
        line
    )
    since_epoch = make_dt_interval(hours=floor(unix_seconds("publish_time") / 3600))
    hour = date_format(expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch, _HOUR_FORMAT)
    lines = messages.select(line.alias("value"), hour.alias("hour"))
    lines.hint("rebalance", "hour").write.mode("append").partitionBy("hour").text(
        landing_dir
    )


def read_landing_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read each line as a ``payload``, with its ``landing_hour`` and ``file_name``."""
    configure_json_parsing(spark)
    file_path = col("_metadata.file_path")
    hour = substring_index(substring_index(file_path, "/hour=", -1), "/", 1)
    return spark.read.text(landing_dir, recursiveFileLookup=True).select(
        to_timestamp(concat(hour, lit(":00:00Z"))).alias("landing_hour"),
        file_path.alias("file_name"),
        col("value").cast("binary").alias("payload"),
    )
