"""Text summaries of alerts and budget allocations, rendered from templates so the numbers always match the data."""

from pyspark.sql import DataFrame

from adtally.advice.alerts import anomaly_digest
from adtally.advice.budget import DEFAULT_BUDGET, MARKET_KEYS, allocate_budget
from adtally.cleaning.outliers import EITHER_FLAG
from adtally.functions.arithmetic import ratio_or_zero, total, totals
from adtally.functions.wording import counted, paragraph, rupees, sentence
from adtally.operators.frames import aggregate, with_global_aggregate
from adtally.sources.scratch import pin

NARRATIVE_INPUTS = (
    "date_id",
    "brand",
    "campaign_name",
    "region",
    "spend_inr",
    "conversion_value_inr",
    "cpc_inr",
)

_ALERT_SUMMARY = paragraph(
    sentence(
        "%s has no unusual spend or cost per click.", "brand", when="alert_count = 0"
    ),
    sentence(
        "%s has %s: %s for spend and %s for cost per click. They hold %s, or %s%% of its spend.",
        "brand",
        counted("alert_count", "flagged row", "flagged rows"),
        "spend_alerts",
        "cpc_alerts",
        rupees("flagged_spend_inr"),
        f"format_number({ratio_or_zero('flagged_spend_inr', 'spend_inr', per=100)}, 1)",
        when="alert_count > 0",
    ),
    sentence(
        "The region with most of them is %s, with %s. Look first at %s, which spent %s on %s: %s.",
        "hotspot.region",
        "hotspot.alert_count",
        "costliest.campaign_name",
        rupees("abs(costliest.outflow)"),
        "string(costliest.date_id)",
        "if(costliest.is_unusual_spend = 1, 'check its budget for a leak', 'check its bids')",
        when="alert_count > 0",
    ),
)


def _budget_reasoning_expr(budget: int) -> str:
    return paragraph(
        sentence(
            "%s has no spend to judge it by, so it gets no budget.",
            "brand",
            when="funded + unfunded = 0",
        ),
        sentence(
            "%s gets %s, or %s%% of %s, over %s in proportion to return on ad spend.",
            "brand",
            rupees("amount_inr"),
            f"format_number(100 * amount_inr / {budget}, 2)",
            rupees(str(budget)),
            counted("funded", "region", "regions"),
            when="funded > 0",
        ),
        sentence(
            "Its best is %s, which returned %s per rupee and gets %s.",
            "best.region",
            "format_number(best.historical_roas, 3)",
            rupees("best.amount_inr"),
            when="funded > 0",
        ),
        sentence(
            "%s gets nothing for %s in which its ads brought in less than they cost.",
            "brand",
            counted("unfunded", "region", "regions"),
            when="unfunded > 0",
        ),
    )


def narrate_findings(ads: DataFrame, budget: int = DEFAULT_BUDGET) -> DataFrame:
    """Return each brand's alert count and allocation, with ``alert_summary`` and ``budget_reasoning`` text."""
    alert_struct = (
        "struct(-spend_inr AS outflow, date_id, campaign_name, is_unusual_spend)"
    )
    market_stats = pin(
        aggregate(
            ads,
            MARKET_KEYS,
            *totals("spend_inr", "conversion_value_inr"),
            f"count_if({EITHER_FLAG}) AS alert_count",
            "sum(is_unusual_spend) AS spend_alerts",
            "sum(is_unusual_cpc) AS cpc_alerts",
            f"coalesce({total('spend_inr', where=EITHER_FLAG)}, 0d) AS flagged_spend_inr",
            f"min({alert_struct}) FILTER (WHERE {EITHER_FLAG}) AS costliest",
        )
    )
    brand_stats = aggregate(
        market_stats.join(
            allocate_budget(market_stats, budget), list(MARKET_KEYS), "left"
        ),
        ["brand"],
        *totals("spend_inr", "flagged_spend_inr"),
        *(
            f"sum({column}) AS {column}"
            for column in ("alert_count", "spend_alerts", "cpc_alerts")
        ),
        "min(costliest) AS costliest",
        "min_by(struct(region, alert_count), struct(-alert_count, region)) AS hotspot",
        "coalesce(sum(amount_inr), 0) AS amount_inr",
        "count_if(reason = 'weighted_by_roas') AS funded",
        "count_if(reason <> 'weighted_by_roas') AS unfunded",
        """min_by(struct(region, historical_roas, amount_inr), struct(-historical_roas, region))
            FILTER (WHERE reason = 'weighted_by_roas') AS best""",
    )
    return brand_stats.selectExpr(
        "brand",
        "alert_count",
        "flagged_spend_inr",
        "amount_inr",
        f"{_ALERT_SUMMARY} AS alert_summary",
        f"{_budget_reasoning_expr(budget)} AS budget_reasoning",
    )


_EXECUTIVE_SUMMARY = paragraph(
    sentence(
        "Among the %s, with %s of spend, %s the flag for unusual spend and %s the flag for unusual cost per click.",
        counted("alert_count", "costliest alert", "costliest alerts"),
        rupees("spend_inr"),
        counted("unusual_spend_alerts", "carries", "carry"),
        counted("unusual_cpc_alerts", "carries", "carry"),
    ),
    sentence(
        "The brand that appears most is %s, with %s, and the region that appears most is %s, with %s.",
        "leaders.brand.member",
        counted("leaders.brand.alert_count", "alert", "alerts"),
        "leaders.region.member",
        counted("leaders.region.alert_count", "alert", "alerts"),
    ),
    sentence(
        "Investigate first the campaign %s of %s on %s, because its spend of %s is the highest of these alerts and %s.",
        "first.campaign_name",
        "first.brand",
        "string(first.date_id)",
        rupees("first.spend_inr"),
        "if(first.is_unusual_spend = 1, 'may be a budget leak', 'bought clicks at an unusual cost')",
    ),
)


def summarize_alerts(alerts: DataFrame) -> DataFrame:
    """Aggregate ranked alerts into one row: flag counts, total spend, top brand and region, and a text ``summary``."""
    alerts = pin(alerts)
    stats = alerts.selectExpr(
        "count(*) AS alert_count",
        "count_if(is_unusual_spend = 1) AS unusual_spend_alerts",
        "count_if(is_unusual_cpc = 1) AS unusual_cpc_alerts",
        f"coalesce({total('spend_inr')}, 0d) AS spend_inr",
        "min_by(struct(*), rank_no) AS first",
    )
    by_dimension = (
        "map_from_entries(collect_list(struct(dimension, struct(member, alert_count))))"
    )
    return with_global_aggregate(
        stats, "leaders", by_dimension, anomaly_digest(alerts).filter("rank_no = 1")
    ).selectExpr(
        "* EXCEPT (first, leaders)",
        "leaders.brand.member AS top_brand",
        "leaders.region.member AS top_region",
        f"if(alert_count = 0, 'There are no alerts.', {_EXECUTIVE_SUMMARY}) AS summary",
    )
