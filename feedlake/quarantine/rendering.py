"""Render quarantine reports as plain text or JSON.

Each report line becomes one line of output, so a report on any number of feeds can be written
without collecting it to a single node. `title` is a column expression that distinguishes multiple
reports; omit it for a single report.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.json_values import encode
from feedlake.quarantine.metrics import BY_FEED, BY_RULE, RECENT_RUNS, TOTAL
from feedlake.session import run_concurrently
from feedlake.storage.locations import Location

_END = "end"
_SECTION_ORDER = [TOTAL, BY_RULE, BY_FEED, RECENT_RUNS, _END]

# JSON delimiters emitted before each section and after the last one.
_JSON_DELIMITERS = {
    BY_RULE: f', "{BY_RULE}": {{',
    BY_FEED: f'}}, "{BY_FEED}": {{',
    RECENT_RUNS: f'}}, "{RECENT_RUNS}": [',
    _END: "]}",
}


def _fragment_struct(
    text: Column, section: Column | None = None, place: Column | None = None
) -> Column:
    section = F.col("section_name") if section is None else section
    return F.struct(
        F.array_position(F.lit(_SECTION_ORDER), section).alias("section"),
        (F.col("place") if place is None else place.cast("long")).alias("place"),
        text.alias("text"),
    )


def _render_fragments(
    lines: DataFrame, title: Column | None, *fragments: Column
) -> DataFrame:
    report_key = (F.lit("") if title is None else title).alias("report")
    fragment_rows = lines.select(report_key, F.inline(F.array(*fragments))).dropna(
        subset="text"
    )
    return fragment_rows.orderBy("report", "section", "place").select("text")


def as_text(lines: DataFrame, title: Column | None = None) -> DataFrame:
    """Render reports as ordered lines of plain text, omitting empty sections."""
    is_total = F.col("section_name") == TOTAL
    label = F.when(is_total, TOTAL).otherwise(F.concat(F.lit("  "), "label"))
    report_heading = F.lit(None) if title is None else F.concat(F.lit("# "), title)
    heading = F.when(is_total, report_heading).otherwise(
        F.concat("section_name", F.lit(":"))
    )
    return _render_fragments(
        lines,
        title,
        _fragment_struct(F.when(F.col("place") == 1, heading), place=F.lit(0)),
        _fragment_struct(F.concat_ws(": ", label, F.col("row_count").cast("string"))),
    )


def as_json(lines: DataFrame, title: Column | None = None) -> DataFrame:
    """Render each report as one JSON object, returned as ordered lines."""
    is_total = F.col("section_name") == TOTAL
    title_field = (
        F.lit("") if title is None else F.format_string('"report": %s, ', encode(title))
    )
    header = F.format_string(f'{{%s"{TOTAL}": %d', title_field, "row_count")
    entry = F.concat(
        F.when(F.col("place") == 1, "    ").otherwise("  , "),
        F.concat_ws(": ", encode("label"), F.col("row_count").cast("string")),
    )
    delimiters = [
        _fragment_struct(F.when(is_total, text), F.lit(section), F.lit(0))
        for section, text in _JSON_DELIMITERS.items()
    ]
    return _render_fragments(
        lines,
        title,
        _fragment_struct(F.when(is_total, header).otherwise(entry)),
        *delimiters,
    )


def save_reports(lines: DataFrame, title: Column, folder: Location) -> DataFrame:
    """Write the reports to `folder` as `lines` (Parquet), `text` and `json`; return the lines."""
    lines = (folder / "lines").write_table(lines)
    run_concurrently(
        folder.spark,
        lambda: as_text(lines, title).write.text((folder / "text").path),
        lambda: as_json(lines, title).write.text((folder / "json").path),
    )
    return lines
