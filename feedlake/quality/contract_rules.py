"""Rule types for dataset contracts. Nulls pass every rule except `not_null`."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.operators.joins import join_lookup

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class RowRule(ABC):
    """A rule evaluated on each row independently. All row rules share one scan."""

    kind: ClassVar[str]
    column: str

    @abstractmethod
    def fails(self) -> Column:
        """Return a predicate that is true for rows that violate the rule."""


@dataclass(frozen=True)
class ValueRule(ABC):
    """A rule evaluated on a column's distinct values, so a frequent value is checked only once."""

    kind: ClassVar[str]
    column: str

    @abstractmethod
    def _failing(self, value_counts: DataFrame, tables: Tables) -> DataFrame: ...

    def failing_values(self, df: DataFrame, tables: Tables) -> DataFrame:
        """Return the values that violate the rule, each with its row `count`."""
        value_counts = (
            df.filter(F.col(self.column).isNotNull()).groupBy(self.column).count()
        )
        return self._failing(value_counts, tables)

    def failing_rows(self, df: DataFrame, key: str, tables: Tables) -> DataFrame:
        """Return the rows whose value violates the rule."""
        invalid_values = self.failing_values(df, tables)
        return join_lookup(
            df, invalid_values, [self.column], spread_by=[key], how="left_semi"
        )


@dataclass(frozen=True)
class NotNull(RowRule):
    """The value must not be null. Empty strings pass."""

    kind = "not_null"

    def fails(self) -> Column:
        return F.col(self.column).isNull()


@dataclass(frozen=True)
class AcceptedValues(RowRule):
    """The value must exactly match one of `values`."""

    kind = "accepted_values"
    values: Sequence

    def fails(self) -> Column:
        return ~F.col(self.column).isin(*self.values)


@dataclass(frozen=True)
class Range(RowRule):
    """The value must be a number within the inclusive bounds."""

    kind = "range"
    at_least: float = float("-inf")
    at_most: float = float("inf")

    def fails(self) -> Column:
        return F.isnan(self.column) | ~F.col(self.column).between(
            self.at_least, self.at_most
        )


@dataclass(frozen=True)
class Unique(ValueRule):
    """The value must be unique across rows."""

    kind = "unique"

    def _failing(self, value_counts: DataFrame, tables: Tables) -> DataFrame:
        return value_counts.filter("count > 1")


@dataclass(frozen=True)
class Relationship(ValueRule):
    """Foreign key check: the value must exist in the `parent_key` column of table `parent`."""

    kind = "relationship"
    parent: str
    parent_key: str

    def _failing(self, value_counts: DataFrame, tables: Tables) -> DataFrame:
        parent_keys = tables[self.parent].select(
            F.col(self.parent_key).alias(self.column)
        )
        return value_counts.join(parent_keys.distinct(), self.column, "left_anti")


RULE_KINDS = {
    rule.kind: rule for rule in (NotNull, AcceptedValues, Range, Unique, Relationship)
}
