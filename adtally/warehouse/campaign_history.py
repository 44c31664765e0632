"""Campaign status history and rename tracking, which the campaign dimension does not capture."""

from pyspark.sql import DataFrame

from adtally.functions.arithmetic import total, totals
from adtally.functions.cells import UNKNOWN
from adtally.operators.components import connected_components
from adtally.operators.frames import aggregate
from adtally.operators.joins import lookup_join
from adtally.sources.scratch import pin

CAMPAIGN_KEYS = ("brand", "campaign_name")
NAME_NODE = "struct(brand, campaign_name)"


def _known(ads: DataFrame, *labels: str) -> DataFrame:
    return ads.filter(" AND ".join(f"{label} <> '{UNKNOWN}'" for label in labels))


def build_campaign_status_history(ads: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per campaign status period. ``valid_to`` is exclusive, null if current.

    A day with both statuses counts as Active, and days without data don't end a period.
    """
    daily = aggregate(
        _known(ads, *CAMPAIGN_KEYS, "status"),
        [*CAMPAIGN_KEYS, "date_id"],
        "min(status) AS status",
    )
    partition_clause = f"PARTITION BY {', '.join(CAMPAIGN_KEYS)}"
    window = f"OVER ({partition_clause} ORDER BY date_id)"
    period_starts = daily.selectExpr(
        "*",
        f"lag(status) {window} AS status_before",
        f"row_number() {window} AS day_no",
        f"count(*) OVER ({partition_clause}) AS all_days",
    ).filter("status IS DISTINCT FROM status_before")
    return period_starts.selectExpr(
        *CAMPAIGN_KEYS,
        "status",
        "date_id AS valid_from",
        f"lead(date_id) {window} AS valid_to",
        f"int(coalesce(lead(day_no) {window}, all_days + 1) - day_no) AS observed_days",
    )


def _build_rename_edges(usage: DataFrame) -> DataFrame:
    """Link each renamed ad's campaign names to the one that sorts first, avoiding an edge for every pair."""
    ads = aggregate(
        usage.filter("ad_id IS NOT NULL"),
        ["brand", "ad_id"],
        "min(campaign_name) AS first",
        "count(*) AS n",
    )
    renamed = lookup_join(usage, pin(ads.filter("n > 1")), ["brand", "ad_id"]).filter(
        "campaign_name > first"
    )
    return renamed.selectExpr(
        f"{NAME_NODE} AS a", "struct(brand, first AS campaign_name) AS b"
    )


def campaign_rename_groups(ads: DataFrame) -> DataFrame:
    """Group each brand's campaign names linked by shared ad IDs under the latest name. Requires ``ad_id``."""
    known_ads = _known(ads, *CAMPAIGN_KEYS)
    usage = pin(
        aggregate(
            known_ads,
            [*CAMPAIGN_KEYS, "ad_id"],
            "max(date_id) AS last_date",
            *totals("spend_inr"),
        )
    )
    components = connected_components(_build_rename_edges(usage))
    campaigns = pin(
        aggregate(
            usage, CAMPAIGN_KEYS, "max(last_date) AS last_date", *totals("spend_inr")
        )
        .selectExpr("*", f"{NAME_NODE} AS node")
        .join(components, "node", "left")
        .selectExpr(
            *CAMPAIGN_KEYS,
            "last_date",
            "spend_inr",
            "coalesce(component, node) AS component",
        )
    )
    groups = aggregate(
        campaigns,
        ["component"],
        "min(struct(-unix_date(last_date), campaign_name)).campaign_name AS group_name",
        "count(*) AS group_size",
        f"{total('spend_inr')} AS group_spend_inr",
    )
    joined = lookup_join(campaigns, pin(groups), ["component"])
    return joined.selectExpr(
        *CAMPAIGN_KEYS, "group_name", "group_size", "group_spend_inr"
    )
