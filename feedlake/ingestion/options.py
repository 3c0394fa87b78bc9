"""Configuration for an ingestion run."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from urllib.parse import quote

from feedlake.quality.rules import ValidationRules


@dataclass(frozen=True)
class RunOptions:
    """Options that control how a run reads and validates records.

    Attributes:
        clock: The run timestamp, used for freshness checks and audit timestamps on new rows.
        run_id: Identifies the run in quarantine and in the run log. Retries should reuse it.
        feeds: The feeds to ingest; None for all.
        max_pages: The maximum number of pages to read per feed; None for no limit.
        validate: If false, only processed ids and duplicates within a page are filtered out.
        quarantine: If false, a feed aborts at its first invalid page instead of quarantining.
        max_age: The maximum allowed event age.
        required_keys: The keys that a payload must contain.
    """

    clock: datetime = field(default_factory=lambda: datetime.now(UTC))
    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    feeds: list[str] | None = None
    max_pages: int | None = None
    validate: bool = True
    quarantine: bool = True
    max_age: timedelta = ValidationRules.max_age
    required_keys: Sequence[str] = ValidationRules.required_keys

    @property
    def folder_name(self) -> str:
        """The run id as a filesystem-safe name that Spark does not treat as hidden."""
        return f"run-{quote(self.run_id, safe='')}"

    @property
    def rules(self) -> ValidationRules | None:
        """The rules that records must pass, or None if validation is disabled."""
        return (
            ValidationRules(self.clock, self.max_age, self.required_keys)
            if self.validate
            else None
        )
