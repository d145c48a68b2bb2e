"""Read CSV load exports, validate each line, and build the hourly load history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadloom.functions.missing import NULL_PLACEHOLDERS, finite_or_null
from loadloom.functions.names import url_decode_path
from loadloom.functions.parsing import parse_plain_number, parse_span_start
from loadloom.operators.grids import TimeGrid
from loadloom.operators.joins import join_lookup
from loadloom.operators.rows import latest, rebalance, spread
from loadloom.sources.store import StoredTable
from loadloom.sources.tables import SCHEMAS, ZONE_SERIES
from loadloom.sources.upserts import DayPartitioning, UpsertTable
from loadloom.storage import materialize

# File name prefix and suffix that identify a load export.
EXPORT_PREFIX = "Total Load - Day Ahead"
EXPORT_SUFFIX = ".csv"

# Deduplication order: for each zone and hour, keep the line that sorts highest by these columns.
LINE_VERSION = ("exported_at", "file_id", "line_no")
MALFORMED_REASONS = ("bad_shape", "bad_time", "bad_number")

_THREE_QUOTED_FIELDS = r'\A"[^"]*+","[^"]*+","[^"]*+"\z'
_LINES_PER_PIECE = 10_000
_LINES_PER_FILE = 1_000_000
_VERBATIM_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "quote": "'",
    "escape": "'",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def is_export_name(file_name: Column) -> Column:
    """Check whether a file name matches the load export naming pattern."""
    return file_name.startswith(EXPORT_PREFIX) & file_name.endswith(EXPORT_SUFFIX)


def read_downloads(
    spark: SparkSession, folder: str, default_zone: int = 0
) -> DataFrame:
    """Read the raw export files downloaded into ``folder`` as numbered lines.

    The zone comes from a ``zone_id=...`` folder in the file's path, and the export time is the
    file's modification time. Large files are read in splits, so line numbers are offset using
    the cumulative line counts of those splits.
    """
    file_glob = f"{EXPORT_PREFIX}*{EXPORT_SUFFIX}"
    raw_df = spark.read.text(folder, recursiveFileLookup=True, pathGlobFilter=file_glob)
    path = F.col("_metadata.file_path")
    zone = F.regexp_extract(path, r"/zone_id=(-?\d+)/", 1).try_cast("long")
    lines_df = raw_df.select(
        F.xxhash64(path).alias("file_id"),
        F.coalesce(zone, F.lit(default_zone)).alias("zone_id"),
        url_decode_path(F.col("_metadata.file_name")).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("exported_at"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line_text"),
        F.col("_metadata.file_block_start").alias("_piece"),
    )
    # A second scan could produce different splits if the cluster is resized between scans.
    lines_df = materialize(lines_df, "downloads")
    splits_df = lines_df.groupBy("file_id", "_piece").agg(
        F.count("*").alias("_n_lines"), F.max("line_no").alias("_last_id")
    )
    last_line_no = F.sum("_n_lines").over(
        Window.partitionBy("file_id").orderBy("_piece")
    )
    offsets_df = splits_df.select(
        "file_id", "_piece", (last_line_no - F.col("_last_id")).alias("_offset")
    )
    line_no = (F.col("line_no") + F.col("_offset")).cast("int")
    numbered_df = join_lookup(lines_df, offsets_df, ["file_id", "_piece"]).withColumn(
        "line_no", line_no
    )
    return numbered_df.drop("_piece", "_offset")


def land_lines(lines_df: DataFrame, folder: str) -> None:
    """Write export lines as CSV to a new folder, partitioned by sanitized file name.

    Each line keeps its source metadata and line number, so an export of any size can be written
    and read in parallel. Lines are rebalanced in chunks because each write task sorts its rows by
    name, and one split of a highly compressed table can hold gigabytes of text.
    """
    sanitized_name = F.regexp_replace("file_name", r"[^A-Za-z0-9 ().-]", "_")
    truncated_name = F.regexp_replace(sanitized_name, r"\A(.{100}).+(.{20})\z", "$1_$2")
    chunked_df = lines_df.withColumn(
        "_piece", F.floor(F.col("line_no") / _LINES_PER_PIECE)
    )
    chunked_df = rebalance(chunked_df, "file_id", "_piece").drop("_piece")
    output_df = chunked_df.withColumns(
        {"exported_at": F.unix_micros("exported_at"), "name": truncated_name}
    )
    writer = output_df.write.options(
        **_VERBATIM_CSV_OPTIONS, maxRecordsPerFile=_LINES_PER_FILE
    )
    writer.partitionBy("name").csv(folder)


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines written by ``land_lines``, pruning partitions with non-export names."""
    schema = (
        SCHEMAS["load_export_lines"].replace("timestamp", "bigint") + ", name string"
    )
    landed_df = (
        spark.read.options(**_VERBATIM_CSV_OPTIONS, mode="FAILFAST")
        .schema(schema)
        .csv(folder)
    )
    restored_cols = {
        "exported_at": F.timestamp_micros("exported_at"),
        "line_text": F.coalesce("line_text", F.lit("")),
    }
    return (
        landed_df.where(is_export_name(F.col("name")))
        .withColumns(restored_cols)
        .drop("name")
    )


def parse_lines(lines_df: DataFrame, grid: TimeGrid) -> DataFrame:
    """Parse ``time_utc`` and ``load_mw``, and add the first rejection ``reason``, if any."""
    text = F.col("line_text")
    extracted_df = spread(lines_df, "file_id", "line_no").withColumns(
        {
            "_span": F.substring_index(F.substring_index(text, '"', 2), '"', -1),
            "_load": F.substring_index(F.substring_index(text, '"', -2), '"', 1),
        }
    )
    fields = F.struct(
        text.rlike(_THREE_QUOTED_FIELDS).alias("_is_shaped"),
        parse_span_start(F.col("_span")).alias("time_utc"),
        parse_plain_number(F.col("_load")).alias("load_mw"),
    )
    # A generator prevents Spark from duplicating the parse expressions in every downstream filter.
    parsed_df = extracted_df.select("*", F.inline(F.array(fields)))
    reason = (
        F.when(~is_export_name(F.col("file_name")), "ignored_file")
        .when(F.col("line_no") == 1, "header")
        .when(~F.col("_is_shaped"), "bad_shape")
        .when(F.col("time_utc").isNull(), "bad_time")
        .when(
            F.col("load_mw").isNull() & ~F.col("_load").isin(*NULL_PLACEHOLDERS),
            "bad_number",
        )
        .when(~grid.contains(F.col("time_utc")), "off_grid")
    )
    return parsed_df.withColumn("reason", reason).drop("_span", "_load", "_is_shaped")


def get_latest_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the latest valid line for each zone and hour, even if its load is null."""
    valid_df = parsed_df.where(F.col("reason").isNull())
    valid_df = valid_df.select(*ZONE_SERIES.columns, "load_mw", *LINE_VERSION)
    return latest(valid_df, ZONE_SERIES.columns, LINE_VERSION)


def hourly_load(lines_df: DataFrame, grid: TimeGrid) -> DataFrame:
    """Return the load for each zone and hour that has a valid line. Gaps are not filled."""
    return get_latest_lines(parse_lines(lines_df, grid)).drop(*LINE_VERSION)


def ingest_exports(lines_df: DataFrame, grid: TimeGrid, output_dir: str) -> DataFrame:
    """Write ``hourly_load`` and malformed lines under ``output_dir``; return the stored load."""
    spark = lines_df.sparkSession
    is_malformed = F.col("reason").isin(*MALFORMED_REASONS)
    # Parse once, and keep the raw text only for lines that will be quarantined.
    parsed_df = parse_lines(lines_df, grid).where(
        is_malformed | F.col("reason").isNull()
    )
    malformed_text = F.when(is_malformed, F.col("line_text"))
    parsed_df = materialize(parsed_df.withColumn("line_text", malformed_text), "lines")
    malformed_df = parsed_df.where(is_malformed).select(*lines_df.columns, "reason")
    StoredTable(spark, f"{output_dir}/quarantine").write(malformed_df)
    hourly_df = get_latest_lines(parsed_df).drop(*LINE_VERSION)
    return StoredTable(spark, f"{output_dir}/hourly_load").write(hourly_df)


def audit_lines(lines_df: DataFrame, grid: TimeGrid) -> DataFrame:
    """Return the line count and first line number for each file and status.

    Deduplicated lines are joined back on file ID and line number. This join key is unique, so an
    hour that was downloaded many times does not skew the join.
    """
    parsed_df = parse_lines(lines_df, grid)
    latest_df = get_latest_lines(parsed_df).select(
        "file_id", "line_no", F.col("load_mw").isNotNull().alias("_has_load")
    )
    load_status = F.when(F.col("_has_load"), "kept").when(
        ~F.col("_has_load"), "no_value"
    )
    status = F.coalesce("reason", load_status, F.lit("superseded")).alias("status")
    return (
        parsed_df.join(latest_df, ["file_id", "line_no"], "left")
        .groupBy("file_id", status)
        .agg(F.count("*").alias("n_lines"), F.min("line_no").alias("first_line_no"))
    )


def build_history_from_exports(lines_df: DataFrame, grid: TimeGrid) -> DataFrame:
    """Build the hourly load history with each value's source and as-of timestamp."""
    return get_latest_lines(parse_lines(lines_df, grid)).select(
        *ZONE_SERIES.columns,
        "load_mw",
        F.lit("export").alias("origin_kind"),
        F.col("exported_at").alias("as_of"),
        F.lit(None).cast("long").alias("reading_id"),
    )


def open_history(spark: SparkSession, folder: str) -> UpsertTable:
    """Open the hourly history table in ``folder``, which need not exist yet.

    The latest value takes precedence. Ties prefer exports, then the highest reading ID. This is
    a total order, so merges are idempotent and independent of batch order.
    """

    def get_latest_records(df: DataFrame) -> DataFrame:
        flagged_df = df.withColumn("_is_export", F.col("origin_kind") == "export")
        version_cols = ["as_of", "_is_export", "reading_id"]
        return latest(flagged_df, ZONE_SERIES.columns, version_cols).drop("_is_export")

    return UpsertTable(
        StoredTable(spark, folder),
        DayPartitioning(days=364),
        "time_utc",
        get_latest_records,
    )


def merge_feed(
    history: UpsertTable, readings_df: DataFrame, grid: TimeGrid
) -> DataFrame:
    """Upsert grid-aligned readings into the history table and return the updated history."""
    feed_df = readings_df.where(grid.contains(F.col("time_utc"))).select(
        *ZONE_SERIES.columns,
        finite_or_null(F.col("load_mw")).alias("load_mw"),
        F.lit("feed").alias("origin_kind"),
        F.col("received_at").alias("as_of"),
        "reading_id",
    )
    history.upsert(feed_df)
    return history.read()
