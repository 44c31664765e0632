"""Approximate aggregates from mergeable sketches, for metrics whose exact value would require a full shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.cells import UNKNOWN
from adtally.operators.frames import aggregate, union_all

# 2**14 buckets give a standard error of 0.8%.
SKETCH_BITS = 14
QUANTILE_ACCURACY = 2000


def approx_distinct_counts(ads: DataFrame, sales: DataFrame) -> DataFrame:
    """Estimate distinct campaign names and order IDs per month and country, with totals under null keys.

    Distinct counts are not additive, so totals are computed by merging the per-group HyperLogLog sketches.
    """
    keys = ["month_start", "region"]
    metrics = {
        "approx_campaigns": (ads, "campaign_name"),
        "approx_orders": (sales, f"nullif(order_id, '{UNKNOWN}')"),
    }
    sketches = union_all(
        aggregate(df, keys, f"hll_sketch_agg({expr}, {SKETCH_BITS}) AS {name}")
        for name, (df, expr) in metrics.items()
    )
    return sketches.cube(*keys).agg(
        *(
            F.expr(
                f"coalesce(hll_sketch_estimate(hll_union_agg({name}, true)), 0) AS {name}"
            )
            for name in metrics
        )
    )


def approx_cost_quantiles(ads: DataFrame) -> DataFrame:
    """Estimate the median, 95th and 99th percentiles of positive spend and cost per click, per month and country."""
    keys = ["month_start", "region"]
    unpivoted = ads.unpivot(keys, ["spend_inr", "cpc_inr"], "metric", "value").filter(
        "value > 0"
    )
    return aggregate(
        unpivoted,
        [*keys, "metric"],
        "count(*) AS value_count",
        f"percentile_approx(value, array(0.5, 0.95, 0.99), {QUANTILE_ACCURACY}) AS found",
    ).selectExpr(
        *keys,
        "metric",
        "value_count",
        "found[0] AS p50",
        "found[1] AS p95",
        "found[2] AS p99",
    )
