"""Lookback windows and point-in-time filtering for fact tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.functions.dates import to_day, add_months

WINDOW_MONTHS = (12, 6, 3)


@dataclass(frozen=True)
class Lookback:
    """The as-of dates to compute features for in a single scan of the fact tables.

    By default, windows have no upper bound, which suits current snapshots but causes target leakage
    for historical dates. ``point_in_time`` excludes rows that are undated or dated on or after the
    as-of date. It cannot restore past values of columns that store only current state: a patient's
    zip, a medication's status and whether a flag is active.
    """

    dates: Sequence[date]
    point_in_time: bool = False

    @property
    def key(self) -> list[str]:
        """The grouping and join key. Omits a constant ``as_of`` to save a shuffle per join."""
        # Sorting is fast only with a high-cardinality leading column, so patient_id goes first.
        return ["patient_id", "as_of"] if len(set(self.dates)) > 1 else ["patient_id"]

    def attach(self, df: DataFrame) -> DataFrame:
        """Repeat each row per date, adding ``as_of`` and the start date of each window."""
        date_exprs = [
            [f"DATE '{day}' AS as_of"]
            + [f"DATE '{add_months(day, -n)}' AS start_{n}mo" for n in WINDOW_MONTHS]
            for day in sorted(set(self.dates))
        ]
        if len(date_exprs) == 1:
            return df.selectExpr("*", *date_exprs[0])
        structs = ", ".join(f"struct({', '.join(fields)})" for fields in date_exprs)
        return df.selectExpr("*", f"inline(array({structs}))")

    def has_happened(self, event_date: Column) -> Column:
        """Check whether ``event_date`` precedes ``as_of``; always true unless ``point_in_time``."""
        return event_date < F.col("as_of") if self.point_in_time else F.lit(True)

    def history(self, facts_df: DataFrame, date_col: str) -> DataFrame:
        """Return the fact rows visible at each as-of date, with no lower date bound."""
        if self.point_in_time:
            facts_df = facts_df.filter(to_day(date_col) < max(self.dates))
        return self.attach(facts_df).filter(self.has_happened(to_day(date_col)))

    def last_year(self, facts_df: DataFrame, date_col: str) -> DataFrame:
        """Return rows in each date's 12-month window, pushing the outer bounds down to the scan."""
        facts_df = facts_df.filter(to_day(date_col) >= add_months(min(self.dates), -12))
        return self.history(facts_df, date_col).filter(
            to_day(date_col) >= F.col("start_12mo")
        )
