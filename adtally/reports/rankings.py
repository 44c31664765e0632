"""Recurring analyst queries: top and bottom performers, and drill-downs into the results.

Campaigns are grouped by ``campaign_name`` across brands, regions and statuses. "This month" and "last
quarter" are relative to ``as_of``, which defaults to the latest ad date, never the system clock. Ties are
broken by name in ascending order.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from adtally.cleaning.outliers import EITHER_FLAG
from adtally.functions.arithmetic import total, totals
from adtally.functions.kpis import AD_RATIOS
from adtally.operators.filters import NO_SLICERS, Slicers
from adtally.operators.frames import (
    aggregate,
    explode_rows_sql,
    union_all,
    with_global_aggregate,
)
from adtally.operators.ranking import top_per_group
from adtally.reports.views import AD_MEASURES, kpi_rollup
from adtally.sources.scratch import pin

LEADERBOARD_DIMENSIONS = ("brand", "region", "campaign_name")


def rank_by_metric(
    ads_df: DataFrame,
    dimension: str,
    metric: str,
    limit: int = 1,
    *,
    ascending: bool = False,
    within: Sequence[str] = (),
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Return the top or bottom members of ``dimension`` by an ad total or ratio, per ``within`` group if given.

    Members with a null metric are excluded. The result includes ``rank_no`` and all totals and ratios.
    """
    candidates_df = kpi_rollup(slicers.apply(ads_df), [*within, dimension]).filter(
        f"{metric} IS NOT NULL"
    )
    return top_per_group(
        candidates_df,
        within,
        [metric if ascending else f"{metric} DESC", dimension],
        limit,
    )


def _with_current_month(df: DataFrame, as_of: date | None) -> DataFrame:
    if as_of is None:
        return with_global_aggregate(df, "this_month", "max(month_start)")
    return df.withColumn("this_month", lit(as_of.replace(day=1)))


def worst_cpc_campaign(ads_df: DataFrame) -> DataFrame:
    """Return the campaign with the highest cost per click in each month."""
    ranked_df = rank_by_metric(
        ads_df, "campaign_name", "agg_cpc_inr", within=["month_start"]
    )
    return ranked_df.selectExpr(
        "month_start", "campaign_name", "total_spend_inr", "total_clicks", "agg_cpc_inr"
    )


def most_purchases_campaign(ads_df: DataFrame) -> DataFrame:
    """Return the campaign with the most attributed purchases in each month."""
    ranked_df = rank_by_metric(
        ads_df, "campaign_name", "total_purchases", within=["month_start"]
    )
    return ranked_df.selectExpr("month_start", "campaign_name", "total_purchases")


def best_roas_brand(ads_df: DataFrame) -> DataFrame:
    """Return the brand with the highest overall return on ad spend."""
    ranked_df = rank_by_metric(ads_df, "brand", "agg_roas")
    return ranked_df.selectExpr(
        "brand", "total_spend_inr", "total_conversion_value_inr", "agg_roas"
    )


def top_campaigns_by_value(ads_df: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top campaigns by attributed revenue."""
    ranked_df = rank_by_metric(
        ads_df, "campaign_name", "total_conversion_value_inr", limit
    )
    return ranked_df.selectExpr(
        "rank_no", "campaign_name", "total_conversion_value_inr"
    )


def lowest_roi_region(ads_df: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return the country with the lowest return on investment in each quarter, flagging the previous quarter."""
    monthly_df = pin(
        aggregate(
            ads_df,
            ["month_start", "region"],
            *totals("spend_inr", "conversion_value_inr"),
        )
    )
    quarterly_df = aggregate(
        _with_current_month(monthly_df, as_of),
        ["trunc(month_start, 'quarter') AS quarter_start", "region"],
        f"{total('spend_inr')} AS total_spend_inr",
        f"{total('conversion_value_inr')} AS total_conversion_value_inr",
        "add_months(trunc(max(this_month), 'quarter'), -3) AS last_quarter",
    ).selectExpr("*", f"{AD_RATIOS['agg_roi_pct']} AS agg_roi_pct")
    ranked_df = top_per_group(
        quarterly_df.filter("total_spend_inr > 0"),
        ["quarter_start"],
        ["agg_roi_pct", "region"],
        1,
    )
    return ranked_df.selectExpr(
        "year(quarter_start) AS year",
        "quarter(quarter_start) AS quarter",
        "region",
        "total_spend_inr",
        "agg_roi_pct",
        "quarter_start = last_quarter AS is_last_quarter",
    )


def leaderboards(
    ads_df: DataFrame, limit: int = 5, as_of: date | None = None
) -> DataFrame:
    """Return the top and bottom brands, countries and campaigns by each ratio, for all time and last month."""
    members_expr = explode_rows_sql(
        ["dimension", "member"],
        ([f"'{column}'", column] for column in LEADERBOARD_DIMENSIONS),
    )
    members_df = ads_df.selectExpr("month_start", members_expr, *AD_MEASURES)
    monthly_df = pin(
        aggregate(
            members_df, ["month_start", "dimension", "member"], *totals(*AD_MEASURES)
        )
    )
    periods_expr = "if(month_start = add_months(this_month, -1), array('all_time', 'last_month'), array('all_time'))"
    directions_expr = explode_rows_sql(
        ["direction", "score"],
        [["'highest'", "-metric_value"], ["'lowest'", "metric_value"]],
    )
    group_keys = ["period_name", "dimension", "metric", "direction"]
    candidates_df = (
        kpi_rollup(
            _with_current_month(monthly_df, as_of).selectExpr(
                "*", f"explode({periods_expr}) AS period_name"
            ),
            ["period_name", "dimension", "member"],
        )
        .unpivot(
            ["period_name", "dimension", "member"],
            list(AD_RATIOS),
            "metric",
            "metric_value",
        )
        .filter("metric_value IS NOT NULL")
        .selectExpr("*", directions_expr)
    )
    ranked_df = top_per_group(candidates_df, group_keys, ["score", "member"], limit)
    return ranked_df.selectExpr(*group_keys, "rank_no", "member", "metric_value")


def drill_down(
    ads_df: DataFrame,
    parent_df: DataFrame,
    join_keys: Sequence[str],
    dimensions: Sequence[str],
) -> DataFrame:
    """Return totals and ratios for the keys present in ``parent_df``, broken down by additional ``dimensions``."""
    return kpi_rollup(ads_df, [*join_keys, *dimensions]).join(
        parent_df.selectExpr(*join_keys), list(join_keys), "left_semi"
    )


def worst_cpc_campaign_by_region(ads_df: DataFrame) -> DataFrame:
    """Break down each month's highest-CPC campaign by country. The ranking and drill-down share one input scan."""
    join_keys = ["month_start", "campaign_name"]
    totals_df = pin(aggregate(ads_df, [*join_keys, "region"], *totals(*AD_MEASURES)))
    return drill_down(totals_df, worst_cpc_campaign(totals_df), join_keys, ["region"])


def flagged_campaigns(ads_df: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return flag counts and flagged spend for each campaign with an outlier flag this month."""
    return aggregate(
        _with_current_month(ads_df, as_of).filter(
            f"month_start = this_month AND {EITHER_FLAG}"
        ),
        ["campaign_name"],
        "count(*) AS flagged_rows",
        "sum(is_unusual_spend) AS unusual_spend_rows",
        "sum(is_unusual_cpc) AS unusual_cpc_rows",
        f"{total('spend_inr')} AS flagged_spend_inr",
    )


def spend_vs_revenue(ads_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Compare monthly ad spend with store revenue by country. A null region marks the total for all countries."""
    group_keys = ["month_start", "region"]
    combined_df = union_all(
        [
            ads_df.selectExpr(*group_keys, "spend_inr"),
            sales_df.selectExpr(*group_keys, "total_sales_inr"),
        ]
    )
    return combined_df.groupingSets([group_keys, ["month_start"]], *group_keys).agg(
        expr(f"coalesce({total('spend_inr')}, 0d) AS total_spend_inr"),
        expr(f"coalesce({total('total_sales_inr')}, 0d) AS store_revenue_inr"),
    )
