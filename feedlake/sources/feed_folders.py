"""Text files partitioned by feed (`feed=<name>/`), the layout used by file storage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.schemas import FEED
from feedlake.session import scoped_settings

_SAFE_NAME_PATTERN = r"\A[a-z0-9][a-z0-9_-]{0,99}\z"


def folder_name() -> Column:
    """Return the `feed` partition column: the feed name if filesystem-safe, otherwise its hash."""
    digest = F.concat(F.lit("~"), F.sha2(FEED, 256))
    return (
        F.when(F.col(FEED).rlike(_SAFE_NAME_PATTERN), F.col(FEED))
        .otherwise(digest)
        .alias("feed")
    )


def read_feed_folders(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under `path` into one row per line: `feed`, `value` and `_metadata`."""
    # Limit partition discovery parallelism; by default Spark runs one listing task per directory.
    listing_parallelism = str(spark.sparkContext.defaultParallelism)
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism
    }
    with scoped_settings(spark, settings):
        lines = spark.read.schema("value STRING, feed STRING").text(path)
    return lines.select("feed", "value", "_metadata")
