"""String expressions for ids, names and cursors, which are opaque values compared by exact match."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace and the four ASCII separators.
_BLANK_PATTERN = r"\A[\p{IsWhite_Space}\x1C-\x1F]*+\z"


def null_to_empty(column: str) -> Column:
    """Replace nulls in `column` with the empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def is_blank(column: str) -> Column:
    """Check whether `column` is null, empty or only whitespace."""
    return null_to_empty(column).rlike(_BLANK_PATTERN)


def sql_string(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
