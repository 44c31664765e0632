"""Monthly budget allocation across markets (brand and region pairs) by return on ad spend (ROAS)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from adtally.functions.arithmetic import growth, ratio, total, totals
from adtally.operators.filters import Slicers
from adtally.operators.frames import aggregate, union_all, with_global_aggregate
from adtally.operators.joins import lookup_join
from adtally.operators.ordering import number_rows, with_running_totals
from adtally.reports.views import monthly_performance
from adtally.sources.scratch import pin

MARKET_KEYS = ("brand", "region")
ALL_REGIONS = "All regions"
SMALLEST_BUDGET = 10_000
DEFAULT_BUDGET = 500_000
LARGEST_BUDGET = 50_000_000

_RETURN_METRICS = (
    f"round({ratio('conversion_value_inr', 'spend_inr')}, 3) AS historical_roas",
    f"round({growth('conversion_value_inr', 'spend_inr', per=100)}, 1) AS historical_roi_pct",
)


def _validate_budget(budget: int) -> None:
    if not SMALLEST_BUDGET <= budget <= LARGEST_BUDGET or budget != int(budget):
        raise ValueError(
            f"the budget must be whole rupees from {SMALLEST_BUDGET:,} to {LARGEST_BUDGET:,}: {budget}"
        )


def _filter_by_region(ads: DataFrame, region: str | None) -> DataFrame:
    return ads if region == ALL_REGIONS else Slicers(region=region).apply(ads)


def _aggregate_markets(ads: DataFrame) -> DataFrame:
    return aggregate(
        ads, MARKET_KEYS, *totals("spend_inr", "conversion_value_inr")
    ).filter("spend_inr > 0")


def _compute_market_weights(ads: DataFrame) -> DataFrame:
    """Return the markets, pinned, with an integer ``weight``: ROAS in thousandths, or 0 if ROI is negative."""
    weight_expr = "CAST(if(historical_roi_pct >= 0, rint(historical_roas * 1000), 0) AS decimal(28, 0))"
    market_returns = _aggregate_markets(ads).selectExpr(*MARKET_KEYS, *_RETURN_METRICS)
    return pin(
        market_returns.selectExpr(
            *MARKET_KEYS, "historical_roas", f"{weight_expr} AS weight"
        )
    )


def _apportion(markets: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Add ``amount_inr``: ``budget_inr * weight / total_weight`` in whole rupees that sum to the budget.

    Uses the largest remainder method within each ``group_keys`` group: shares are rounded down, then the
    markets with the largest remainders each receive one of the leftover rupees.
    """
    numerator = "CAST(budget_inr AS decimal(9, 0)) * weight"
    shares = markets.selectExpr(
        "*",
        f"{numerator} DIV total_weight AS floor_inr",
        f"{numerator} % total_weight AS remainder",
    )
    ranked = number_rows(shares, [*group_keys, "remainder DESC", *MARKET_KEYS], "place")
    cutoff_expr = "min(place) + max(budget_inr) - sum(floor_inr)"
    if group_keys:
        ranked = lookup_join(
            ranked,
            pin(aggregate(ranked, group_keys, f"{cutoff_expr} AS first_without")),
            group_keys,
        )
    else:
        ranked = with_global_aggregate(ranked, "first_without", cutoff_expr)
    return ranked.selectExpr(
        "*", "coalesce(floor_inr + int(place < first_without), 0) AS amount_inr"
    )


def historical_roas(
    ads: DataFrame, daily_sales: DataFrame, region: str | None = None
) -> DataFrame:
    """Rank markets with spend by descending ROAS. Store revenue repeats per ad row, as in the monthly view."""
    markets = aggregate(
        monthly_performance(_filter_by_region(ads, region), daily_sales),
        MARKET_KEYS,
        f"{total('total_spend_inr')} AS spend_inr",
        f"{total('total_conversion_value_inr')} AS conversion_value_inr",
        f"{total('total_store_revenue_inr')} AS store_revenue_inr",
    )
    history = markets.filter("spend_inr > 0").selectExpr(
        *MARKET_KEYS,
        "spend_inr AS historical_spend_inr",
        "conversion_value_inr AS historical_conversion_value_inr",
        *_RETURN_METRICS,
        "store_revenue_inr",
    )
    ranked = number_rows(history, ["historical_roas DESC", *MARKET_KEYS], "rank_no")
    return ranked.selectExpr("int(rank_no) AS rank_no", *history.columns)


def allocate_budget(
    ads: DataFrame, budget: int = DEFAULT_BUDGET, region: str | None = None
) -> DataFrame:
    """Allocate a budget in proportion to ROAS, exact to the rupee. Markets with negative ROI receive zero."""
    _validate_budget(budget)
    markets = _compute_market_weights(_filter_by_region(ads, region)).selectExpr(
        "*", f"{int(budget)} AS budget_inr"
    )
    reason_expr = """CASE
        WHEN total_weight IS NULL THEN 'none_eligible' WHEN weight > 0 THEN 'weighted_by_roas' ELSE 'negative_roi'
    END"""
    return _apportion(
        with_global_aggregate(markets, "total_weight", "nullif(sum(weight), 0)")
    ).selectExpr(
        *MARKET_KEYS,
        "historical_roas",
        "100 * amount_inr / budget_inr AS allocation_pct",
        "amount_inr",
        f"{reason_expr} AS reason",
    )


def allocate_budget_requests(ads: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply the ``allocate_budget`` logic to a batch of ``request_id, budget_inr, region_filter`` requests.

    A request that can't be allocated produces a single row with the reason in ``outcome``.
    """
    markets = _compute_market_weights(ads).selectExpr(
        "*", "explode(array('', '=' || region)) AS scope"
    )
    scope_weights = aggregate(markets, ["scope"], "sum(weight) AS total_weight")
    outcome_expr = f"""CASE
        WHEN budget_inr IS NULL OR budget_inr NOT BETWEEN {SMALLEST_BUDGET} AND {LARGEST_BUDGET} THEN 'invalid_budget'
        WHEN total_weight IS NULL THEN 'no_history'
        WHEN total_weight = 0 THEN 'none_eligible'
        ELSE 'allocated'
    END"""
    scope_expr = f"coalesce('=' || nullif(region_filter, '{ALL_REGIONS}'), '')"
    validated = pin(
        requests.selectExpr("request_id", "budget_inr", f"{scope_expr} AS scope")
        .join(scope_weights, "scope", "left")
        .selectExpr("*", f"{outcome_expr} AS outcome")
    )
    allocated = _apportion(
        lookup_join(markets, validated.filter("outcome = 'allocated'"), ["scope"]),
        ["request_id"],
    )
    return union_all(
        [
            allocated.selectExpr("request_id", "outcome", *MARKET_KEYS, "amount_inr"),
            validated.filter("outcome <> 'allocated'").selectExpr(
                "request_id", "outcome"
            ),
        ]
    )


def allocate_budget_capped(
    ads: DataFrame, budget: int = DEFAULT_BUDGET, cap_multiple: int = 3
) -> DataFrame:
    """Allocate a budget by ROAS, capping each market at a multiple of its share of historical spend.

    Uses water-filling: markets with ROAS of at least 1 get ``least(cap, level * roas)``, and reach their caps
    in ``cap / roas`` order as the level rises. Capping any prefix of that order and distributing the rest gives
    a lower bound on the level that spends the budget, so that level is the largest candidate and no loop is needed.
    """
    _validate_budget(budget)
    markets = with_global_aggregate(
        pin(_aggregate_markets(ads)), "all_spend", total("spend_inr")
    ).selectExpr(
        *MARKET_KEYS,
        f"{ratio('conversion_value_inr', 'spend_inr')} AS roas",
        f"{cap_multiple * budget} * {ratio('spend_inr', 'all_spend')} AS cap_inr",
    )
    candidates = with_running_totals(
        markets.filter("roas >= 1").selectExpr("*", "cap_inr / roas AS capped_at"),
        ["capped_at", *MARKET_KEYS],
        before={"capped_inr": "cap_inr"},
        onward={"uncapped_roas": "roas"},
    )
    return with_global_aggregate(
        markets, "level", f"max(({budget} - capped_inr) / uncapped_roas)", candidates
    ).selectExpr(
        *markets.columns,
        "if(roas >= 1, least(cap_inr, level * roas), 0d) AS amount_inr",
    )
