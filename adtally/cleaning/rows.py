"""Clean both feeds: deduplicate, drop rows without a valid date, repair numbers and normalize labels."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from adtally.cleaning.copies import ROW_KEY, with_row_key
from adtally.cleaning.outliers import (
    EITHER_FLAG,
    OUTLIER_FLAGS,
    Baseline,
    flag_outliers,
)
from adtally.functions import cells
from adtally.functions.arithmetic import growth, ratio
from adtally.operators.frames import aggregate, explode_rows_sql
from adtally.sources.feeds import (
    ADS,
    RECEIVED_AT,
    STORE,
    Feed,
    Field,
    FieldKind,
    require_columns,
)

ROW_RATIOS = {
    "ctr_pct": ratio("clicks", "impressions", per=100),
    "cpc_inr": ratio("spend_inr", "clicks"),
    "cpm_inr": ratio("spend_inr", "impressions", per=1000),
    "roas": ratio("conversion_value_inr", "spend_inr"),
    "roi_pct": growth("conversion_value_inr", "spend_inr", per=100),
}

AD_METRICS_SCHEMA = """spend_inr double, impressions double, clicks double, purchases double,
    conversion_value_inr double, ctr_pct double, cpc_inr double, cpm_inr double, roas double, roi_pct double,
    metric_recalc_flag int, is_unusual_spend int, is_unusual_cpc int"""
AD_METRICS = [column.split()[0] for column in AD_METRICS_SCHEMA.split(",")]
CAMPAIGNS_CLEAN_SCHEMA = f"brand string, date date, campaign_name string, status string, region string, {AD_METRICS_SCHEMA}"
SALES_CLEAN_SCHEMA = """brand string, date date, order_id string, sales_channel string, region string,
    total_sales_inr double, returns_inr double, total_orders double"""

_ARRIVED_AT = f"min(CAST({RECEIVED_AT} AS timestamp_ntz)) AS arrived_at"


def _parse_cell_expr(column: str, kind: FieldKind, feed: Feed) -> str:
    parsers = {
        FieldKind.LABEL: cells.label,
        FieldKind.NUMBER: cells.number,
        FieldKind.ORDER_ID: cells.order_id,
        FieldKind.DATE: partial(
            cells.day_first_date, other_formats=feed.other_date_formats
        ),
    }
    return parsers[kind](column)


def _aliased_cell_expr(column: str, field: Field, feed: Feed) -> str:
    return f"{_parse_cell_expr(column, field.kind, feed)} AS {field.clean}"


def parse_rows(raw: DataFrame, feed: Feed, keep: Sequence[str] = ()) -> DataFrame:
    """Parse and rename raw columns without repair: unparseable dates and numbers become null, negatives are kept.

    ``keep`` lists extra columns to pass through.
    """
    require_columns(raw, feed.raw_columns, feed.table)
    return raw.selectExpr(
        *(_aliased_cell_expr(field.raw, field, feed) for field in feed.fields), *keep
    )


def parse_distinct_rows(raw: DataFrame, feed: Feed, *aggregates: str) -> DataFrame:
    """Parse like ``parse_rows`` and deduplicate, adding the row key and any ``aggregates`` computed per key.

    Partial aggregation merges duplicates before the shuffle, so heavily duplicated rows cause no skew. Text columns
    are grouping keys, even though the row key determines them, because aggregating strings forces a sort aggregate.
    """
    require_columns(raw, feed.raw_columns, feed.table)
    text_exprs = (_aliased_cell_expr(field.raw, field, feed) for field in feed.texts)
    non_text_fields = (field for field in feed.fields if field not in feed.texts)
    value_exprs = (
        f"max({_parse_cell_expr(field.raw, field.kind, feed)}) AS {field.clean}"
        for field in non_text_fields
    )
    return aggregate(
        with_row_key(raw), [*ROW_KEY, *text_exprs], *value_exprs, *aggregates
    )


def has_invalid_number(feed: Feed) -> str:
    """Return a SQL predicate matching parsed rows with a missing, unparseable or negative number."""
    return f"({' OR '.join(map(cells.needs_repair, feed.numbers))})"


def _repair_rows(parsed: DataFrame, feed: Feed, keep: Sequence[str]) -> DataFrame:
    # Drop rows without a valid date: they belong to no period, and imputing a date would distort that day's results.
    columns = (
        (
            f"{cells.repair_number(field.clean)} AS {field.clean}"
            if field.kind is FieldKind.NUMBER
            else field.clean
        )
        for field in feed.fields
    )
    return parsed.filter("date IS NOT NULL").selectExpr(*columns, *keep)


def row_ratio(name: str) -> str:
    return f"coalesce({cells.finite_or_null(ROW_RATIOS[name])}, 0d)"


def with_row_ratios(ads: DataFrame) -> DataFrame:
    """Add any missing ratio columns. Ratios compress poorly, so clean ad rows are shuffled and staged without them."""
    return ads.selectExpr(
        "*",
        *(
            f"{row_ratio(name)} AS {name}"
            for name in ROW_RATIOS
            if name not in ads.columns
        ),
    )


def ad_baseline_aggregates() -> list[str]:
    """Return aggregate expressions that compute the clean rows' ``Baseline`` from unrepaired, unfiltered parsed rows."""
    spend = cells.repair_number("spend_inr")
    cpc = f"coalesce({cells.finite_or_null(ratio(spend, cells.repair_number('clicks')))}, 0d)"
    return Baseline.aggregates(
        spend_inr=f"if(date IS NULL, NULL, {spend})",
        cpc_inr=f"if(date IS NULL, NULL, {cpc})",
    )


def repair_ads(
    parsed: DataFrame, keep: Sequence[str] = (), feed: Feed = ADS
) -> DataFrame:
    """Drop parsed ad rows without a valid date, repair numbers, and add the ratios and the repair flag."""
    repaired = _repair_rows(
        parsed, feed, [f"int({has_invalid_number(feed)}) AS metric_recalc_flag", *keep]
    )
    ratios = (f"{row_ratio(name)} AS {name}" for name in ROW_RATIOS)
    return repaired.selectExpr(
        *(field.clean for field in feed.fields), *ratios, "metric_recalc_flag", *keep
    )


def repair_sales(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop parsed store rows without a valid date and repair numbers."""
    return _repair_rows(parsed, STORE, keep)


def _parse_for_cleaning(raw: DataFrame, feed: Feed, keep: Sequence[str]) -> DataFrame:
    extra_columns = (name for name in keep if name not in ROW_KEY)
    extra_aggregates = (
        _ARRIVED_AT if name == "arrived_at" else f"max({name}) AS {name}"
        for name in extra_columns
    )
    # Most invalid dates contain no digits, so this cheap prefilter drops those rows before the shuffle.
    return parse_distinct_rows(
        raw.filter("report_date RLIKE '[0-9]'"), feed, *extra_aggregates
    )


def clean_ad_rows(
    raw: DataFrame, keep: Sequence[str] = (), feed: Feed = ADS
) -> DataFrame:
    """Clean ad rows lazily in a single pass, without adding outlier flags.

    ``keep`` can include extra columns, the row key and ``arrived_at`` (when the row was first received).
    """
    return repair_ads(_parse_for_cleaning(raw, feed, keep), keep, feed)


def clean_campaigns(raw: DataFrame, feed: Feed = ADS) -> DataFrame:
    """Build the clean ad table. Rows that only become identical after cleaning are not deduplicated."""
    ads = clean_ad_rows(raw, feed=feed)
    deferred_ratios = (
        name for name in ROW_RATIOS if name not in OUTLIER_FLAGS.values()
    )
    return with_row_ratios(flag_outliers(ads.drop(*deferred_ratios))).select(
        *ads.columns, *OUTLIER_FLAGS
    )


def clean_sales(
    raw: DataFrame, keep: Sequence[str] = (), feed: Feed = STORE
) -> DataFrame:
    """Build the clean store table. See ``clean_ad_rows`` for ``keep``."""
    return _repair_rows(_parse_for_cleaning(raw, feed, keep), feed, keep)


def clean_labels(raw: DataFrame, feed: Feed, columns: Sequence[str]) -> DataFrame:
    """Return the combinations of ``columns`` (labels and optionally ``date``) that occur in the clean rows.

    Duplicate rows add no combinations, so no row key is needed. Each distinct combination of raw values is parsed
    once, and the result may contain duplicates after normalization.
    """
    fields = [field for field in feed.fields if field.clean in columns]
    valid_date_rows = raw.filter(
        f"{_parse_cell_expr('report_date', FieldKind.DATE, feed)} IS NOT NULL"
    )
    distinct_raw = valid_date_rows.select(*(field.raw for field in fields)).distinct()
    return distinct_raw.selectExpr(
        *(_aliased_cell_expr(field.raw, field, feed) for field in fields)
    ).select(*columns)


def get_outlier_ad_rows(raw: DataFrame, baseline: Baseline) -> DataFrame:
    """Return clean ad rows flagged as outliers. Duplicates have identical flags, so only flagged rows are shuffled."""
    cost_exprs = [
        cells.repair_number(cells.number(column))
        for column in ("amount_spent_inr", "clicks_all")
    ]
    # Use a generator rather than a projection, so the filter doesn't re-parse a column for each reference to it.
    costs = raw.selectExpr(
        "struct(*) AS row", explode_rows_sql(["spend_inr", "clicks"], [cost_exprs])
    )
    outliers = baseline.add_flags(
        costs.selectExpr("*", f"{row_ratio('cpc_inr')} AS cpc_inr")
    ).filter(EITHER_FLAG)
    return baseline.add_flags(clean_ad_rows(outliers.select("row.*")))
