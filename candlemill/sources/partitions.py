"""Table partitioning strategies. Rows with the same key must map to the same partition."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, trunc, when

from candlemill.functions.periods import is_on_days, utc_date


class Partitioning:
    """Base strategy that puts all rows in a single partition."""

    has_many_partitions = False

    def of_row(self) -> Column:
        """Return an expression for each row's partition name."""
        return lit("all")

    def selects(self, names: list[str]) -> Column:
        """Return a predicate matching rows in the named partitions."""
        return self.of_row().isin(names)

    def covering(self, days: list[str]) -> list[str]:
        """Return the partitions that may contain rows for the given UTC days."""
        return ["all"]

    def between(self, names: list[str], first_day: str, last_day: str) -> list[str]:
        """Prune ``names`` to partitions that may contain rows in an inclusive UTC date range."""
        first = self.covering([first_day])
        last = self.covering([last_day])
        return [
            name for name in names if name in first or first[-1] <= name <= last[-1]
        ]


@dataclass(frozen=True)
class ByDay(Partitioning):
    """Partition by the UTC day of the ``time`` column, with names like ``2024-03-27``."""

    time: str
    has_many_partitions = True

    def of_row(self) -> Column:
        return utc_date(self.time)

    def selects(self, names: list[str]) -> Column:
        return is_on_days(self.time, names)

    def covering(self, days: list[str]) -> list[str]:
        return days


@dataclass(frozen=True)
class ByMonth(Partitioning):
    """Partition by the UTC month of the ``time`` column, named after the month's first day."""

    time: str

    def of_row(self) -> Column:
        return trunc(utc_date(self.time), "month")

    def covering(self, days: list[str]) -> list[str]:
        return [f"{day[:-2]}01" for day in days]


@dataclass(frozen=True)
class OpenOrByDay(Partitioning):
    """Like ``ByDay``, but rows stay in the ``OPEN`` partition while ``is_open`` is true."""

    time: str
    OPEN = "open"

    def of_row(self) -> Column:
        return when(col("is_open"), self.OPEN).otherwise(
            utc_date(self.time).cast("string")
        )

    def covering(self, days: list[str]) -> list[str]:
        return [self.OPEN, *days]


UNPARTITIONED = Partitioning()
