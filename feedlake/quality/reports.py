"""Result and error types for data quality jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


class ChecksFailed(RuntimeError):
    """Raised when a job completes with failed checks."""


@dataclass(frozen=True)
class CheckReport:
    """One row per check in `results`, and the names of the `failed` checks."""

    results: DataFrame
    failed: list[str]

    @property
    def passed(self) -> bool:
        """True if no check failed."""
        return not self.failed

    def raise_if_failed(self) -> None:
        """Raise `ChecksFailed` if any check failed, for callers that must abort on failure."""
        if self.failed:
            raise ChecksFailed("failed checks: " + ", ".join(self.failed))
