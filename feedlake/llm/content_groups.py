"""Join rows to their groups of identical content without shuffling the content a second time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedlake.operators.joins import join_lookup


def join_groups(
    rows: DataFrame, digests: DataFrame, groups: DataFrame, salt_columns: Sequence[str]
) -> DataFrame:
    """Left-join `digests` (`rows` without the `content` column) to `groups`.

    `groups` must aggregate all rows of the digests it covers by `digest` and `content`. If a digest
    has a single group, its rows are known to be identical and the digest alone is the join key.
    Only rows with colliding digests are read again and joined on content.
    """
    collisions = groups.groupBy("digest").count().filter("count > 1")
    if collisions.isEmpty():
        return join_lookup(
            digests, groups.drop("content"), ["digest"], salt_columns, "left"
        )
    collision_free = [
        df.join(collisions, "digest", "left_anti") for df in (digests, groups)
    ]
    colliding_groups = groups.join(collisions, "digest", "left_semi")
    content_matches = join_lookup(
        rows, colliding_groups, ["digest", "content"], salt_columns
    ).drop("content")
    return join_groups(rows, *collision_free, salt_columns).unionByName(content_matches)
