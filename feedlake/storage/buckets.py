"""Hash bucketing used to partition the ledger and quarantine tables."""

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlake.schemas import FEED


@dataclass(frozen=True)
class Buckets:
    """Hashes feeds into `count` buckets to keep the partition count bounded as feeds are added.

    A skewed feed is salted by event ID across consecutive buckets, starting at its base bucket.
    `spreads` maps the hash of the feed name to the number of buckets it uses. This configuration
    applies to new tables; existing tables keep their own.
    """

    count: int = 16
    spreads: dict[str, int] = field(default_factory=dict)

    @property
    def sql(self) -> str:
        """The SQL expression that computes a row's bucket."""
        map_entries = ", ".join(
            f"{feed_hash}, {salt_count}"
            for feed_hash, salt_count in self.spreads.items()
        )
        salt = f"nvl(pmod(hash(event_id), try_element_at(map({map_entries}), hash({FEED}))), 0)"
        base_bucket = f"pmod(hash({FEED}), {self.count})"
        return (
            f"({base_bucket} + {salt}) % {self.count}" if map_entries else base_bucket
        )

    def may_hold(self, bucket: Column, feed: str) -> Column:
        """Return a predicate that is true if `bucket` can contain rows for `feed`."""
        feed_hash = F.hash(F.lit(feed)).cast("long")
        salt_count = F.lit(1)
        if self.spreads:
            salt_counts = F.create_map(
                *[F.lit(int(x)) for pair in self.spreads.items() for x in pair]
            )
            salt_count = F.coalesce(
                F.try_element_at(salt_counts, feed_hash), salt_count
            )
        return F.pmod(bucket - feed_hash, F.lit(self.count)) < salt_count
