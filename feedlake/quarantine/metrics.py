"""Quarantine metrics: total record count, counts by rule and by feed, and the most recent runs.

A report is a DataFrame of report lines (`LINE_COLUMNS`), where `place` is the 1-based position
within a section. The `rendering` module formats it as text or JSON.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.json_values import plain_text, string_value
from feedlake.operators.joins import union_all
from feedlake.operators.ordering import top_n_per_group, with_row_number
from feedlake.schemas import FEED
from feedlake.session import create_local_df
from feedlake.sources.quarantine_files import read_lines, with_parsed_entries
from feedlake.storage.locations import Location
from feedlake.storage.scratch import new_scratch_location

TOTAL = "total_records"
BY_RULE = "by_failed_rule"
BY_FEED = "by_pipeline"
RECENT_RUNS = "recent_run_ids"

LINE_COLUMNS = ["section_name", "place", "label", "row_count"]
TABLE_REPORT_KEY = ["filtered", "feed_filter"]
RECENT_LIMIT = 5


def _section_struct(name: str, label: Column) -> Column:
    return F.struct(F.lit(name).alias("section_name"), label.alias("label"))


def _report_key(feed: Column | None) -> Column:
    """Build the `TABLE_REPORT_KEY` struct for one feed, or for the unfiltered report if None."""
    feed_filter = F.lit("") if feed is None else feed
    return F.struct(
        F.lit(feed is not None).alias("filtered"), feed_filter.alias("feed_filter")
    )


def _build_count_lines(
    report_rows: DataFrame, all_rows: DataFrame, main_report_key: Column
) -> DataFrame:
    """Compute totals and per-rule counts for every report, and per-feed counts for the main one."""
    total = _section_struct(TOTAL, F.lit(""))
    by_rule = _section_struct(BY_RULE, F.col("failed_rule"))
    main_key = main_report_key.alias("report")
    section_rows = union_all(
        report_rows.select(
            "report", F.explode(F.array(total, by_rule)).alias("line"), FEED
        ),
        all_rows.select(
            main_key, _section_struct(BY_FEED, F.col(FEED)).alias("line"), FEED
        ),
        # Placeholder so an empty report still has a total. Its feed is null, so it is not counted.
        all_rows.sparkSession.range(1).select(main_key, total.alias("line")),
    ).select("report.*", "line.*", FEED)
    section_key = [*TABLE_REPORT_KEY, "section_name"]
    counts = section_rows.groupBy(*section_key, "label").agg(
        F.count(FEED).alias("row_count")
    )
    return with_row_number(counts, section_key, [F.desc("row_count"), "label"], "place")


def _build_recent_run_lines(report_rows: DataFrame, limit: int) -> DataFrame:
    rows = report_rows.select("report.*", "quarantined_at", "run_id")
    latest_rows = top_n_per_group(
        rows, TABLE_REPORT_KEY, [F.desc("quarantined_at"), "run_id"], limit, "age"
    )
    position = F.count("*").over(Window.partitionBy(*TABLE_REPORT_KEY).orderBy("age"))
    return (
        latest_rows.groupBy(*TABLE_REPORT_KEY, F.col("run_id").alias("label"))
        .agg(F.min("age").alias("age"))
        .withColumns({"section_name": F.lit(RECENT_RUNS), "place": position})
    )


def build_table_report(
    quarantine: DataFrame, feed: str | None = None, recent_limit: int = RECENT_LIMIT
) -> DataFrame:
    """Build the quarantine table report, optionally filtered to one feed.

    Per-feed counts ignore the filter. Recent runs are the distinct runs among the latest
    `recent_limit` rows, so there may be fewer than `recent_limit`.
    """
    report_key = _report_key(None if feed is None else F.lit(feed))
    rows = quarantine if feed is None else quarantine.filter(F.col(FEED) == feed)
    rows = rows.withColumn("report", report_key)
    lines = union_all(
        _build_count_lines(rows, quarantine, report_key),
        _build_recent_run_lines(rows, recent_limit),
    )
    return lines.select(*LINE_COLUMNS)


def build_all_table_reports(
    quarantine: DataFrame, recent_limit: int = RECENT_LIMIT
) -> DataFrame:
    """Build the unfiltered report and one per feed. Only the unfiltered one has counts by feed."""
    overall_key = _report_key(None)
    rows = quarantine.withColumn(
        "report", F.explode(F.array(overall_key, _report_key(F.col(FEED))))
    )
    lines = union_all(
        _build_count_lines(rows, quarantine, overall_key),
        _build_recent_run_lines(rows, recent_limit),
    )
    return lines.select(*TABLE_REPORT_KEY, *LINE_COLUMNS)


def _file_label(field_name: str) -> Column:
    value = F.col(f"entry.{field_name}")
    return F.when(value.isNull(), "unknown").otherwise(
        F.coalesce(plain_text(value), F.lit("None"))
    )


def build_file_reports(
    lines: DataFrame,
    files: DataFrame,
    staging_location: Location,
    recent_limit: int = RECENT_LIMIT,
) -> DataFrame:
    """Build one report per `file_name` in `files` from its `QUARANTINE_LINES` rows.

    Files have no timestamps, so line order determines recency and breaks ties. Lines are parsed
    once and written to `staging_location`, where the `readable=false` partition holds non-blank
    lines that are not JSON objects.
    """
    is_readable = F.col("entry").isNotNull()
    parsed = with_parsed_entries(lines).select(
        "file_name",
        "line_no",
        _file_label("failed_rule").alias("rule_label"),
        _file_label(FEED).alias("feed_label"),
        string_value(F.col("entry.run_id")).alias("run_label"),
        F.when(~is_readable, F.col("line_text")).alias("line_text"),
        is_readable.alias("readable"),
    )
    entries = staging_location.write_table(parsed, partition_by=["readable"]).filter(
        "readable"
    )
    sections = F.array(
        _section_struct(TOTAL, F.lit("")),
        _section_struct(BY_RULE, F.col("rule_label")),
        _section_struct(BY_FEED, F.col("feed_label")),
        _section_struct(RECENT_RUNS, F.col("run_label")),
    )
    section_rows = entries.select("file_name", "line_no", F.inline(sections)).dropna(
        subset="label"
    )
    total_placeholders = files.select(
        "file_name", F.inline(F.array(_section_struct(TOTAL, F.lit(""))))
    )
    is_count_section = F.col("section_name") != RECENT_RUNS
    counts = (
        union_all(section_rows, total_placeholders)
        .groupBy("file_name", "section_name", "label")
        .agg(
            F.when(is_count_section, F.count("line_no")).alias("row_count"),
            F.when(is_count_section, F.min("line_no")).alias("first_line"),
            F.max("line_no").alias("last_line"),
        )
    )
    order_by = [F.desc("row_count"), "first_line", F.desc("last_line")]
    ranked = with_row_number(counts, ["file_name", "section_name"], order_by, "place")
    is_included = is_count_section | (F.col("place") <= recent_limit)
    return ranked.filter(is_included).select("file_name", *LINE_COLUMNS)


def build_location_reports(
    location: Location, recent_limit: int = RECENT_LIMIT
) -> DataFrame:
    """Run `build_file_reports` on a JSON Lines file or folder. A missing path has a zero total."""
    files = lines = read_lines(location)
    if lines.isEmpty():
        files = create_local_df(location.spark, [(location.path,)], "file_name STRING")
    return build_file_reports(
        lines, files, new_scratch_location(location.spark, "lines"), recent_limit
    )
