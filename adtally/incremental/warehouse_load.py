"""Incrementally load new deliveries of either feed into a persisted star schema without rebuilding it."""

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from adtally.cleaning.copies import ROW_KEY, ROW_KEY_SCHEMA
from adtally.cleaning.outliers import EITHER_FLAG, Baseline
from adtally.cleaning.rows import (
    ROW_RATIOS,
    clean_ad_rows,
    clean_sales,
    with_row_ratios,
)
from adtally.functions.arithmetic import total
from adtally.functions.calendar import date_literal
from adtally.incremental.batches import (
    parse_dated_rows,
    collect_distinct_days,
    month_predicate,
    count_rows_by_month,
    find_redelivered_rows,
    stage_by_day,
)
from adtally.operators.frames import aggregate, create_literal_table, union_all
from adtally.operators.joins import JoinFigures, lookup_join
from adtally.operators.ordering import number_rows
from adtally.plans.warehouse_build import BrokenWarehouse
from adtally.reports.views import BRAND_DAY_KEYS, sales_by_brand_day
from adtally.session import run_concurrently
from adtally.sources import files
from adtally.sources.batch_log import Batch, BatchLog
from adtally.sources.feeds import ADS, STORE, Feed
from adtally.sources.scratch import stage
from adtally.warehouse import checks, star
from adtally.warehouse.catalog import STORED_SCHEMAS, Warehouse
from adtally.warehouse.rows import as_ad_rows, as_sales_rows

AD_COUNTS = "ad_rows_by_brand_day"
DAILY_SALES = "sales_by_brand_day"
ADDED_COUNT_COLUMNS = ("added_ad_rows", "added_store_rows")
REPORT_SCHEMA = """batch_start date, month_start date, added_ad_rows bigint, added_store_rows bigint, campaigns bigint,
    channels bigint, flagged_rows bigint, spend_inr double, net_revenue_inr double"""


@dataclass(frozen=True)
class _FactSpec:
    """Maps a feed to its fact table and the dimension table that holds its labels.

    ``complete`` adds the derived columns that ``clean`` omits, after the rows have been partitioned and sorted.
    """

    feed: Feed
    clean: Callable[[DataFrame], DataFrame]
    fact: str
    dimension: str
    labels: Sequence[str]
    complete: Callable[[DataFrame], DataFrame]


_FACT_SPECS = (
    _FactSpec(
        ADS,
        lambda raw: as_ad_rows(clean_ad_rows(raw, keep=ROW_KEY)).drop(*ROW_RATIOS),
        "fact_campaign_performance",
        "dim_campaign",
        star.CAMPAIGN_KEY_ORDER,
        with_row_ratios,
    ),
    _FactSpec(
        STORE,
        lambda raw: as_sales_rows(clean_sales(raw, keep=ROW_KEY)),
        "fact_sales",
        "dim_channel",
        star.CHANNEL_LABELS,
        lambda sales: sales,
    ),
)


class _AppendResult(NamedTuple):
    """The rows a batch appended to a fact table, their daily counts, and the next value of both surrogate keys."""

    rows: DataFrame
    day_sizes: dict[date, int]
    free_ids: dict[str, int]

    @property
    def days(self) -> DataFrame:
        return create_literal_table(
            self.rows.sparkSession,
            [{"date_id": day} for day in self.day_sizes],
            "date_id date",
        )


@dataclass(frozen=True)
class IncrementalWarehouseLoader:
    """Maintains a warehouse equivalent to a full build of all rows received so far, but with stable surrogate keys.

    All tables are append-only, and ``open_warehouse`` exposes the committed batches. Each batch stores the mean and
    standard deviation of the entire ad fact table. Outlier flags for both old and new rows are derived from these at
    read time, so refreshing the flags rewrites no files.
    """

    spark: SparkSession
    folder: str

    @property
    def _log(self) -> BatchLog:
        return BatchLog(self.spark, self.folder)

    def _extend(
        self, spec: _FactSpec, raw: DataFrame, batch: Batch, earlier: list[Batch]
    ) -> _AppendResult:
        """Append new fact rows and new dimension members, scanning ``raw`` only once."""
        fact_key = checks.PRIMARY_KEYS[spec.fact]
        dimension_key = checks.PRIMARY_KEYS[spec.dimension]
        start_ids = {
            key: earlier[-1].entry["free_ids"][key] if earlier else 1
            for key in (fact_key, dimension_key)
        }
        cleaned = stage_by_day(spec.clean(raw))
        months = count_rows_by_month(cleaned, spec.feed)
        new_rows = cleaned
        if earlier and months:
            existing = self._log.read(
                spec.fact, f"{ROW_KEY_SCHEMA}, date_id date, month_start date", earlier
            )
            stored_days = self._stored_days(spec.feed, earlier, months)
            redelivered = find_redelivered_rows(
                existing.filter(month_predicate(months)),
                cleaned,
                spec.feed,
                days=stored_days,
            )
            new_rows = cleaned.join(redelivered, list(ROW_KEY), "left_anti")

        # Redelivered rows contain no new labels, so there is no need to filter them out here.
        label_counts = stage(
            aggregate(
                parse_dated_rows(cleaned, spec.feed),
                spec.labels,
                "count(*) AS row_count",
            )
        )
        read_dimension = partial(
            self._log.read, spec.dimension, STORED_SCHEMAS[spec.dimension]
        )
        new_labels = label_counts.drop("row_count").join(
            read_dimension(earlier).hint("merge"), list(spec.labels), "left_anti"
        )
        batch.write(
            spec.dimension,
            number_rows(
                stage(new_labels),
                spec.labels,
                dimension_key,
                start=start_ids[dimension_key],
            ),
        )
        keyed = star.with_dimension_key(
            new_rows, read_dimension([*earlier, batch]), spec.labels, label_counts
        )
        facts = spec.complete(star.partition_and_sort(keyed, dimension_key, months))
        appended = batch.write(
            spec.fact,
            star.with_row_id(facts, fact_key, start=start_ids[fact_key]),
            ["month_start"],
        )
        max_id_exprs = [f"max({key}) AS {key}" for key in start_ids]
        counts = appended.selectExpr("*", "1L AS row_count")
        count_expr = "sum(row_count) AS row_count"
        if spec.feed == ADS:
            counts = batch.write(
                AD_COUNTS, aggregate(counts, BRAND_DAY_KEYS, count_expr, *max_id_exprs)
            )
        daily_stats = aggregate(
            counts, ["date_id"], count_expr, *max_id_exprs
        ).collect()
        next_ids = {
            key: max([value, *(day[key] + 1 for day in daily_stats)])
            for key, value in start_ids.items()
        }
        return _AppendResult(
            appended, {day.date_id: day.row_count for day in daily_stats}, next_ids
        )

    def _ad_counts(self, batches: list[Batch]) -> DataFrame:
        """Return each batch's ad ``row_count`` by brand and day, reading facts only for batches without stored counts."""
        has_counts = {
            batch: files.exists(self.spark, batch.table_path(AD_COUNTS))
            for batch in batches
        }
        key_schema = "date_id date, brand string"
        counts = self._log.read(
            AD_COUNTS,
            f"{key_schema}, row_count bigint",
            list(filter(has_counts.get, batches)),
        )
        facts = self._log.read(
            "fact_campaign_performance",
            key_schema,
            [batch for batch in batches if not has_counts[batch]],
        )
        return union_all([counts, facts.selectExpr(*BRAND_DAY_KEYS, "1L AS row_count")])

    def _stored_days(
        self, feed: Feed, batches: list[Batch], months: Collection[date]
    ) -> list[date]:
        """Return the days in ``months`` on which the feed has facts, using its much smaller daily aggregates."""
        daily = (
            self._ad_counts(batches)
            if feed == ADS
            else self._log.read(DAILY_SALES, "date_id date", batches)
        )
        recent = daily.filter(f"date_id >= {date_literal(min(months))}")
        return collect_distinct_days(
            recent.selectExpr(
                "date_id", "trunc(date_id, 'month') AS month_start"
            ).filter(month_predicate(months))
        )

    def apply(self, raw: Mapping[Feed, DataFrame], batch_start: date) -> None:
        """Load raw rows from either or both feeds, skipping rows already loaded in any period.

        A key violation or a null raises ``BrokenWarehouse``. A failed or interrupted load leaves the
        warehouse unchanged.
        """
        earlier = self._log.batches()
        batch = self._log.begin()
        raw_by_feed = {
            spec.feed: create_literal_table(self.spark, [], spec.feed.raw_schema)
            for spec in _FACT_SPECS
        } | dict(raw)
        jobs = [
            partial(self._extend, spec, raw_by_feed[spec.feed], batch, earlier)
            for spec in _FACT_SPECS
        ]
        ads, sales = run_concurrently(self.spark, jobs)
        added_counts = _count_added_by_month(ads, sales)
        if earlier and not added_counts:
            return
        dates = star.dim_date(ads.days, sales.days)
        existing_dates = self._log.read("dim_date", "date_id date", earlier)
        baseline, *_ = run_concurrently(
            self.spark,
            [
                lambda: Baseline.of(ads.rows),
                lambda: batch.write(
                    "dim_date", dates.join(existing_dates, "date_id", "left_anti")
                ),
                lambda: batch.write(DAILY_SALES, sales_by_brand_day(sales.rows)),
            ],
        )
        if earlier:
            baseline = Baseline.from_values(earlier[-1].entry["baseline"]).merge(
                baseline
            )
        warehouse = Warehouse.of_batches([*earlier, batch], baseline)
        monthly_stats, sales_join, _ = run_concurrently(
            self.spark,
            [
                lambda: _collect_monthly_stats(warehouse, list(added_counts)),
                lambda: JoinFigures.of(
                    self._ad_counts([*earlier, batch]),
                    warehouse.daily_sales,
                    BRAND_DAY_KEYS,
                    "row_count",
                ),
                lambda: _verify_increment(
                    warehouse, Warehouse.of_batches([batch], baseline)
                ),
            ],
        )
        batch.publish(
            baseline=baseline._asdict(),
            free_ids=ads.free_ids | sales.free_ids,
            sales_join=sales_join,
            report=[
                {
                    "batch_start": batch_start,
                    **added_counts[stats["month_start"]],
                    **stats,
                }
                for stats in monthly_stats
            ],
        )

    def report(self) -> DataFrame:
        """Return the added row counts and post-load monthly totals for each batch period and affected month."""
        rows = {}
        for row in (
            row for batch in self._log.batches() for row in batch.entry["report"]
        ):
            key = row["batch_start"], row["month_start"]
            rows[key] = row | {
                name: row[name] + rows.get(key, {}).get(name, 0)
                for name in ADDED_COUNT_COLUMNS
            }
        return create_literal_table(self.spark, list(rows.values()), REPORT_SCHEMA)


def _count_added_by_month(ads: _AppendResult, sales: _AppendResult) -> dict[date, dict]:
    monthly_counts = defaultdict(lambda: dict.fromkeys(ADDED_COUNT_COLUMNS, 0))
    for column, result in zip(ADDED_COUNT_COLUMNS, (ads, sales)):
        for day, row_count in result.day_sizes.items():
            monthly_counts[day.replace(day=1)][column] += row_count
    return dict(monthly_counts)


def _collect_monthly_stats(warehouse: Warehouse, months: list[date]) -> list[dict]:
    ads = warehouse.ads.selectExpr(
        "month_start", "campaign_id", f"{EITHER_FLAG} AS is_flagged", "spend_inr"
    )
    facts = union_all(
        [ads, warehouse.sales.select("month_start", "channel_id", "net_revenue_inr")]
    )
    sum_exprs = [
        f"coalesce({total(amount)}, 0d) AS {amount}"
        for amount in ("spend_inr", "net_revenue_inr")
    ]
    member_totals = aggregate(
        facts.filter(month_predicate(months)),
        ["month_start", "campaign_id", "channel_id"],
        "count_if(is_flagged) AS n",
        *sum_exprs,
    )
    count_exprs = [
        "count(campaign_id) AS campaigns",
        "count(channel_id) AS channels",
        "sum(n) AS flagged_rows",
    ]
    return [
        row.asDict()
        for row in aggregate(
            member_totals, ["month_start"], *count_exprs, *sum_exprs
        ).collect()
    ]


def _verify_increment(whole: Warehouse, increment: Warehouse) -> None:
    """Validate the full dimensions and the new facts. Existing facts are already validated and have lower ids."""
    tables = {
        name: (increment if name in checks.FOREIGN_KEYS else whole).tables[name]
        for name in checks.PRIMARY_KEYS
    }
    columns_by_table = {name: df.columns for name, df in tables.items()}
    results = union_all(
        [checks.check_not_null(tables, columns_by_table), checks.check_keys(tables)]
    )
    if failed := results.filter("NOT passed").collect():
        raise BrokenWarehouse(
            f"the batch failed these checks: {[row.asDict() for row in failed]}"
        )
