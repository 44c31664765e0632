"""User-supplied filters. Text values are passed to Spark as literals, never as SQL, to prevent SQL injection."""

from calendar import monthrange
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from adtally.functions.calendar import CALENDAR_FIELDS, calendar_field, date_literal
from adtally.operators.frames import quoted


def _all_of(conditions: list[Column]) -> Column:
    return reduce(and_, conditions) if conditions else lit(True)


@dataclass(frozen=True)
class Slicers:
    """Filters shared by all dashboard pages. None means no filter, and both dates are inclusive.

    ``brand`` and ``region`` filter both ads and store sales. ``ad_brand`` filters only the ads, to compare one
    brand's spend with store-wide sales.
    """

    date_from: date | None = None
    date_to: date | None = None
    brand: str | None = None
    region: str | None = None
    ad_brand: str | None = None

    def without(self, *names: str) -> "Slicers":
        return replace(self, **dict.fromkeys(names))

    def with_month_before(self) -> "Slicers":
        """Return a copy with the date range expanded to whole months, plus the preceding month."""
        start = self.date_from and (
            self.date_from.replace(day=1) - timedelta(days=1)
        ).replace(day=1)
        end = self.date_to and self.date_to.replace(
            day=monthrange(self.date_to.year, self.date_to.month)[1]
        )
        return replace(self, date_from=start, date_to=end)

    @property
    def labels(self) -> list[str]:
        """The label columns referenced by the active slicers."""
        values = {
            "brand": self.ad_brand if self.brand is None else self.brand,
            "region": self.region,
        }
        return [label for label, value in values.items() if value is not None]

    def _conditions(self, df: DataFrame) -> list[Column]:
        label_filters = [("brand", self.brand), ("region", self.region)]
        if self.ad_brand is not None and "spend_inr" in df.columns:
            label_filters.append(("brand", self.ad_brand))
        conditions = [
            col(column) == value for column, value in label_filters if value is not None
        ]
        # The month_start predicates don't affect the result; they enable partition pruning on stored fact tables.
        if self.date_from is not None:
            start = date_literal(self.date_from)
            conditions.append(
                expr(f"date_id >= {start} AND month_start >= trunc({start}, 'month')")
            )
        if self.date_to is not None:
            end = date_literal(self.date_to)
            conditions.append(expr(f"date_id <= {end} AND month_start <= {end}"))
        return conditions

    def condition(self, df: DataFrame) -> Column:
        return _all_of(self._conditions(df))

    def apply(self, df: DataFrame) -> DataFrame:
        conditions = self._conditions(df)
        return df.filter(_all_of(conditions)) if conditions else df


NO_SLICERS = Slicers()


@dataclass(frozen=True)
class RowFilter(Slicers):
    """An analyst-defined filter on ad rows: the slicers plus additional conditions, combined with AND.

    ``equals``, ``above`` and ``below`` map columns or calendar fields to values; thresholds are exclusive.
    ``name_contains`` matches a literal substring of the campaign name, ignoring ASCII case. ``name_like`` is
    an ILIKE pattern for the whole name, with ``%`` and ``_`` wildcards.
    """

    equals: Mapping[str, object] = field(default_factory=dict)
    above: Mapping[str, float] = field(default_factory=dict)
    below: Mapping[str, float] = field(default_factory=dict)
    name_contains: str | None = None
    name_like: str | None = None

    def _conditions(self, df: DataFrame) -> list[Column]:
        def resolve_column(name: str) -> Column:
            return expr(
                calendar_field(name) if name in CALENDAR_FIELDS else quoted(name)
            )

        conditions = super()._conditions(df)
        conditions += [
            resolve_column(name) == value for name, value in self.equals.items()
        ]
        conditions += [
            resolve_column(name) > value for name, value in self.above.items()
        ]
        conditions += [
            resolve_column(name) < value for name, value in self.below.items()
        ]
        if self.name_contains is not None:
            escaped_text = "".join(
                rf"\x{{{ord(character):x}}}" for character in self.name_contains
            )
            conditions.append(col("campaign_name").rlike(f"(?i){escaped_text}"))
        if self.name_like is not None:
            conditions.append(col("campaign_name").ilike(self.name_like))
        return conditions


def slice_rows(df: DataFrame, filters: Mapping[str, Slicers]) -> DataFrame:
    """Emit each row once per matching filter, tagged with its ``slice_name``. All filters run in a single pass."""
    matches = (
        struct(
            lit(name).alias("slice_name"), row_filter.condition(df).alias("_matches")
        )
        for name, row_filter in filters.items()
    )
    return df.select(inline(array(*matches)), "*").filter("_matches").drop("_matches")
