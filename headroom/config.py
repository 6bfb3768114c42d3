"""Run configuration and the date windows derived from it."""

import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from functools import wraps
from types import MappingProxyType

from headroom.functions.literals import literal

# Lookback windows in days, relative to the run date.
WEEK_DAYS = 7
RECENT_DAYS = 30
REFRESH_DAYS = 30
BACKFILL_DAYS = 31
HORIZON_DAYS = 100

AS_OF_ENV_VAR = "HEADROOM_AS_OF"


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `first` to `last`, open-ended if `last` is None."""

    first: date
    last: date | None = None

    def covers(self, date_expr: str) -> str:
        """Return a SQL predicate that checks whether `date_expr` falls within the period."""
        if self.last is None:
            return f"({date_expr} >= {literal(self.first)})"
        return f"({date_expr} >= {literal(self.first)} AND {date_expr} <= {literal(self.last)})"


@dataclass(frozen=True)
class CustomRange:
    """The report's secondary date window, as offsets in days before the run date.

    The default excludes the last week, whose conversion data is still incomplete.
    """

    start_offset: int = 37
    end_offset: int = 7

    def __post_init__(self) -> None:
        if not 0 <= self.end_offset <= self.start_offset:
            raise ValueError(f"offsets must satisfy 0 <= end <= start, got {self}")


@dataclass(frozen=True)
class RunConfig:
    """Configuration for a single run.

    Attributes:
        as_of: The run date. Jobs never read the system clock, so runs are reproducible.
        currency: The reference currency that amounts are converted to.
        custom_range: The report's secondary date window, in addition to the last 30 days.
        console_url: The base URL of the advertising console that report rows link to.
        run_time: The timestamp written to report rows. Defaults to midnight UTC on the run date.
    """

    as_of: date
    currency: str
    custom_range: CustomRange = CustomRange()
    console_url: str = "https://ads.example"
    run_time: datetime | None = None

    def __post_init__(self) -> None:
        if not re.fullmatch("[A-Z]{3}", self.currency or ""):
            raise ValueError(
                f"a reference currency such as 'EUR' is needed, got {self.currency!r}"
            )

    def days_ago(self, days: int) -> date:
        return self.as_of - timedelta(days=days)

    def converted(self, name: str) -> str:
        """The name of a column that holds `name` in the reference currency, as in `cost_eur`."""
        return f"{name}_{self.currency.lower()}"

    @property
    def timestamp(self) -> datetime:
        return self.run_time or datetime.combine(
            self.as_of, datetime.min.time(), timezone.utc
        )

    @property
    def yesterday(self) -> date:
        return self.days_ago(1)

    @property
    def last_week(self) -> Period:
        """The report's 7-day window. Open-ended, so it includes today's partial results."""
        return Period(self.days_ago(WEEK_DAYS))

    @property
    def recent(self) -> Period:
        """The report's 30-day window, also open-ended."""
        return Period(self.days_ago(RECENT_DAYS))

    @property
    def custom_period(self) -> Period:
        offsets = self.custom_range
        return Period(
            self.days_ago(offsets.start_offset), self.days_ago(offsets.end_offset)
        )

    @property
    def horizon(self) -> Period:
        """The maximum lookback for the report's fact data, regardless of the custom range."""
        return Period(self.days_ago(HORIZON_DAYS))

    @property
    def refresh_window(self) -> Period:
        """The date range that the daily refresh may overwrite."""
        return Period(self.days_ago(REFRESH_DAYS), self.yesterday)

    @property
    def backfill_window(self) -> Period:
        """The date range to backfill when a manager is onboarded."""
        return Period(self.days_ago(BACKFILL_DAYS), self.yesterday)


@dataclass(frozen=True)
class Selection:
    """Report row filters on `managers` and `accounts`. None disables a filter."""

    managers: Sequence[str] | None = None
    accounts: Sequence[int] | None = None


def current_day() -> date:
    """Return the date set by the scheduler in `$HEADROOM_AS_OF`, defaulting to today in UTC."""
    override = os.environ.get(AS_OF_ENV_VAR)
    return (
        date.fromisoformat(override) if override else datetime.now(timezone.utc).date()
    )


def defaults_to_today(query: Callable) -> Callable:
    """Decorate a named query so that its `config` defaults to `current_day()` and EUR."""

    @wraps(query)
    def wrapper(spark, data_dir, config=None, *args, **kwargs):
        return query(
            spark, data_dir, config or RunConfig(current_day(), "EUR"), *args, **kwargs
        )

    return wrapper


# Defaults for the named queries that demonstrate report instances and selections.
EXAMPLE_INSTANCES = MappingProxyType(
    {
        "main": CustomRange(37, 7),
        "fortnight": CustomRange(14, 1),
        "quarter": CustomRange(110, 20),
    }
)
_EXAMPLE_MANAGERS = ("1269038514", "1334712608")
EXAMPLE_SELECTIONS = MappingProxyType(
    {
        "all": Selection(),
        "managers": Selection(_EXAMPLE_MANAGERS),
        "account": Selection(_EXAMPLE_MANAGERS, accounts=(1480326597,)),
    }
)
