"""Forecast the record count per run, with a single model fitted across all feeds.

Volumes have weekly seasonality and drop to zero during outages, so the model uses medians. A
feed's median for a given weekday comes from a small sample, so it is shrunk towards the feed's
overall level multiplied by the global seasonal factor for that weekday.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.times import utc_day
from feedlake.operators.joins import join_lookup
from feedlake.schemas import FEED
from feedlake.session import create_local_df, run_concurrently
from feedlake.storage.locations import Location

# Weight of the seasonal prior, as an equivalent number of runs for one feed and weekday.
PRIOR_RUNS = 4

_WEEKDAYS = list(range(7))
_WEEK_SCHEMA = "weekday INT, factor DOUBLE, new_feed_records DOUBLE"
_FEED_SCHEMA = "pipeline_name STRING, weekday INT, usual_records DOUBLE"


def _with_weekday(runs: DataFrame) -> DataFrame:
    return runs.withColumn("weekday", F.weekday(utc_day("started_at")))


def _median(value: Column) -> Column:
    """Average the lower and upper medians, approximated with a mergeable quantile sketch."""
    medians = F.percentile_approx(value, [0.4999, 0.5001])
    return (medians[0] + medians[1]) / 2


def _compute_weekly_seasonality(runs: DataFrame) -> DataFrame:
    """Return one row per weekday with its mean volume and its ratio to the overall mean."""
    per_weekday = runs.rollup("weekday").agg(
        F.avg(F.greatest("records_ingested", F.lit(0)))
    )
    means = dict(per_weekday.collect())
    global_mean = means.get(None) or 0.0
    weekday_means = [(day, means.get(day, global_mean)) for day in _WEEKDAYS]
    rows = [
        (day, mean / global_mean if global_mean else 1.0, mean)
        for day, mean in weekday_means
    ]
    return create_local_df(runs.sparkSession, rows, _WEEK_SCHEMA)


@dataclass(frozen=True)
class VolumeModel:
    """Expected volume per feed and weekday, with a per-weekday fallback for unseen feeds.

    `week` always has seven rows, so it is broadcast.
    """

    week: DataFrame
    feeds: DataFrame

    @classmethod
    def fit(cls, runs: DataFrame) -> "VolumeModel":
        """Fit the model on finished runs."""
        runs = _with_weekday(runs)
        record_count = F.col("records_ingested")
        seasonality = F.broadcast(_compute_weekly_seasonality(runs))
        levels = (
            runs.join(seasonality, "weekday")
            .groupBy(FEED)
            .agg(_median(F.try_divide(record_count, "factor")).alias("level"))
            .withColumn("weekday", F.explode(F.lit(_WEEKDAYS)))
            .join(seasonality, "weekday")
        )
        weekday_stats = runs.groupBy(FEED, "weekday").agg(
            _median(record_count).alias("own_median"), F.count("*").alias("own_runs")
        )
        weighted_sum = f"own_runs * own_median + {PRIOR_RUNS} * level * factor"
        estimate_expr = f"({weighted_sum}) / (own_runs + {PRIOR_RUNS}) AS usual_records"
        joined = levels.join(weekday_stats, [FEED, "weekday"], "left").fillna(0)
        return cls(seasonality, joined.selectExpr(FEED, "weekday", estimate_expr))

    def save(self, location: Location) -> None:
        """Save the model as two Parquet tables."""
        run_concurrently(
            location.spark,
            lambda: self.week.coalesce(1).write.parquet((location / "week").path),
            lambda: self.feeds.write.parquet((location / "feeds").path),
        )

    @classmethod
    def load(cls, location: Location) -> "VolumeModel":
        """Load a model written by `save`."""
        seasonality = (location / "week").read_parquet(_WEEK_SCHEMA)
        return cls(seasonality, (location / "feeds").read_parquet(_FEED_SCHEMA))

    def predict(self, runs: DataFrame) -> DataFrame:
        """Add `expected_records`, which depends only on each run's feed and `started_at`."""
        features = _with_weekday(runs)
        joined = join_lookup(
            features, self.feeds, [FEED, "weekday"], ["run_id"], "left"
        )
        expected = F.greatest(
            F.coalesce("usual_records", "new_feed_records"), F.lit(0.0)
        )
        return joined.join(F.broadcast(self.week), "weekday").select(
            *runs.columns, expected.alias("expected_records")
        )
