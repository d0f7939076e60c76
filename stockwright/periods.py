"""Calendar periods that produce literal date range predicates, which Spark pushes down to the scan."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

ONE_DAY = timedelta(days=1)


def month_start(day: date, offset: int = 0) -> date:
    """Return the first day of the month `offset` months after the month of `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + offset, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"a period cannot end on {self.last}, before its start on {self.first}"
            )

    @classmethod
    def month_of(cls, day: date, offset: int = 0) -> Period:
        """Return the calendar month `offset` months after the month of `day`."""
        return cls(month_start(day, offset), month_start(day, offset + 1) - ONE_DAY)

    def months_before(self, num_months: int) -> Period:
        """Return the `num_months` full months before the month in which this period starts."""
        return Period(
            month_start(self.first, -num_months), month_start(self.first) - ONE_DAY
        )

    @property
    def months(self) -> list[Period]:
        """The calendar months that overlap this period, in chronological order."""
        num_months = (
            (self.last.year - self.first.year) * 12
            + self.last.month
            - self.first.month
            + 1
        )
        return [Period.month_of(self.first, offset) for offset in range(num_months)]

    @property
    def prior(self) -> Period:
        """The immediately preceding period with the same number of months."""
        return self.months_before(len(self.months))

    @property
    def with_prior(self) -> Period:
        """The range spanning both the prior period and this one."""
        return Period(self.prior.first, self.last)

    def holds_sql(self, date_col: str) -> str:
        """Return a SQL predicate that checks whether `date_col` falls within the period."""
        return (
            f"({date_col} >= DATE '{self.first}' AND {date_col} <= DATE '{self.last}')"
        )

    def holds(self, date_col: str) -> Column:
        """Return a boolean column that checks whether `date_col` falls within the period."""
        return F.expr(self.holds_sql(date_col))
