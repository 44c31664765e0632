"""Alerts built from outlier flags. Flags are computed once over the whole feed, so filters here don't affect them."""

from pyspark.sql import DataFrame

from adtally.cleaning.outliers import EITHER_FLAG, OUTLIER_FLAGS, Baseline
from adtally.functions.arithmetic import totals
from adtally.operators.filters import Slicers
from adtally.operators.frames import aggregate, explode_rows_sql
from adtally.operators.ordering import number_rows
from adtally.operators.ranking import top_per_group, top_rows
from adtally.warehouse.star import CAMPAIGN_LABELS

FLAG_FILTERS = {
    "spend": "is_unusual_spend = 1",
    "cpc": "is_unusual_cpc = 1",
    "either": EITHER_FLAG,
}
ALERT_SORT_ORDER = (
    "spend_inr DESC",
    "date_id",
    "brand",
    "campaign_name",
    "region",
    "cpc_inr",
    "roas",
    *OUTLIER_FLAGS,
)


def _select_alerts(ads: DataFrame, kind: str) -> DataFrame:
    if kind not in FLAG_FILTERS:
        raise ValueError(
            f"the flag kind must be one of {', '.join(FLAG_FILTERS)}: {kind!r}"
        )
    return ads.filter(FLAG_FILTERS[kind]).selectExpr(
        "date_id",
        "brand",
        "campaign_name",
        "region",
        "round(spend_inr, 2) AS spend_inr",
        "round(cpc_inr, 2) AS cpc_inr",
        "round(roas, 3) AS roas",
        *OUTLIER_FLAGS,
    )


def anomaly_alerts(
    ads: DataFrame, kind: str = "either", brand: str | None = None, limit: int = 100
) -> DataFrame:
    """Return the top flagged rows by spend. Severity is ``red`` for unusual spend, ``amber`` for unusual CPC only."""
    top_alerts = top_rows(
        _select_alerts(Slicers(brand=brand).apply(ads), kind), ALERT_SORT_ORDER, limit
    )
    return top_alerts.selectExpr(
        "*", "if(is_unusual_spend = 1, 'red', 'amber') AS severity"
    )


def anomaly_alerts_by_brand(ads: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top alerts by spend for each brand and flag kind."""
    alerts = _select_alerts(ads, "either")
    kinds_expr = explode_rows_sql(
        ["flag_kind", "applies"],
        ([f"'{kind}'", cond] for kind, cond in FLAG_FILTERS.items()),
    )
    exploded = alerts.selectExpr("*", kinds_expr).filter("applies")
    ranked = top_per_group(exploded, ["brand", "flag_kind"], ALERT_SORT_ORDER, limit)
    return ranked.selectExpr(
        "brand", "flag_kind", "rank_no", *alerts.drop("brand").columns
    )


def anomaly_digest(alerts: DataFrame) -> DataFrame:
    """Rank brands and regions by alert count."""
    members = alerts.selectExpr(
        explode_rows_sql(
            ["dimension", "member"], [["'brand'", "brand"], ["'region'", "region"]]
        ),
        "spend_inr",
    )
    return aggregate(
        members,
        ["dimension", "member"],
        "count(*) AS alert_count",
        *totals("spend_inr"),
    ).selectExpr(
        "*",
        "row_number() OVER (PARTITION BY dimension ORDER BY alert_count DESC, spend_inr DESC, member) AS rank_no",
    )


def outlier_scores(ads: DataFrame, baseline: Baseline | None = None) -> DataFrame:
    """Return the flagged rows with z-scores for spend and cost per click.

    Pass the full feed's ``baseline`` if ``ads`` is a subset of the feed.
    """
    baseline = baseline or Baseline.of(ads)
    return ads.filter(EITHER_FLAG).selectExpr(
        "date_id",
        *CAMPAIGN_LABELS,
        "spend_inr",
        "cpc_inr",
        f"{baseline.spend_inr.score('spend_inr')} AS spend_z",
        f"{baseline.cpc_inr.score('cpc_inr')} AS cpc_z",
    )


def list_brands(ads: DataFrame) -> DataFrame:
    """Return the distinct advertising brands with their sort positions, for use in brand filters."""
    brands = number_rows(ads.select("brand").distinct(), ["brand"], "sort_no")
    return brands.selectExpr("int(sort_no) AS sort_no", "brand")
