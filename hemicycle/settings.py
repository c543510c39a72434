"""Configuration shared by jobs and models."""

from dataclasses import dataclass, field, replace
from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo


@dataclass(frozen=True)
class Settings:
    """The timestamp, scope and limits for a single run.

    Attributes:
        now: the run timestamp, recorded on all writes and used to calculate ages.
        scope_start: the first date that the models cover.
        zone: the parliament's time zone, used for dates and for timestamps without an offset.
        house_seats: the total number of seats in the house.
        min_shared: the minimum number of shared votes required to report an agreement share.
        storage_limit: if set, loads and renewals stop once the ledger totals this many bytes.
        renew_after_days: the age in days at which the raw tables are rewritten.
        batch_rows: the number of rows per write batch when loading an entity.
        pass_gaps: whether a load continues past gaps (unfetched ranges) in the feed.
    """

    now: datetime = field(default_factory=lambda: datetime.now(UTC))
    scope_start: date = date(2021, 3, 31)
    zone: str = "Europe/Amsterdam"
    house_seats: int = 150
    min_shared: int = 20
    storage_limit: int | None = None
    renew_after_days: int = 45
    batch_rows: int = 10_000_000
    pass_gaps: bool = False

    def __post_init__(self) -> None:
        if self.now.tzinfo is None:
            raise ValueError("now needs a time zone")
        if self.batch_rows < 1:
            raise ValueError("batch_rows must be positive")

    @property
    def today(self) -> date:
        return self.now.astimezone(ZoneInfo(self.zone)).date()

    @property
    def calendar_end(self) -> date:
        """The last calendar date, set one year ahead to cover scheduled sittings."""
        return self.today + timedelta(days=365)


# Named queries default to a fixed run timestamp so that their results are reproducible.
PINNED_SETTINGS = Settings(
    datetime(2026, 9, 28, 6, tzinfo=UTC), storage_limit=8 * 1024**3, pass_gaps=True
)
UNLIMITED_SETTINGS = replace(PINNED_SETTINGS, storage_limit=None)
