"""K-means clustering of campaigns by performance."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from adtally.cleaning.rows import ROW_RATIOS
from adtally.functions.arithmetic import deviation, totals, z_score
from adtally.operators.frames import aggregate
from adtally.sources.scratch import pin

FEATURES = ("ctr_pct", "cpc_inr", "roas")
NUM_RESTARTS = 3


def segment_campaigns(ads: DataFrame, k: int = 5) -> DataFrame:
    """Cluster campaigns into ``k`` segments by click-through rate, cost per click and return on ad spend.

    Each brand and campaign pair gets a ``segment``. The ratios are long-tailed, so they are log-transformed and
    standardized first.
    """
    campaign_totals = aggregate(
        ads,
        ["brand", "campaign_name"],
        *totals("spend_inr", "impressions", "clicks", "conversion_value_inr"),
    )
    campaigns = pin(
        campaign_totals.filter(
            "spend_inr > 0 AND impressions > 0 AND clicks > 0"
        ).selectExpr(
            "brand",
            "campaign_name",
            *(f"{ROW_RATIOS[name]} AS {name}" for name in FEATURES),
        )
    )
    log_features = [f"log1p({name})" for name in FEATURES]
    count, *stats = campaigns.selectExpr(
        "count(*)", *(f"array(avg({x}), {deviation(x)})" for x in log_features)
    ).first()
    if not count:
        return campaigns.selectExpr("*", "0 AS segment")
    z_scores = ", ".join(
        z_score(x, f"{mean!r}d", f"{stddev!r}d")
        for x, (mean, stddev) in zip(log_features, stats)
    )
    features = campaigns.withColumn(
        "features", array_to_vector(expr(f"array({z_scores})"))
    )

    # Poor initialization can leave a cluster empty. Only the row solver supports fewer points than clusters.
    for seed in range(NUM_RESTARTS):
        model = KMeans(
            k=k, maxIter=50, tol=0.02, seed=seed, solver="row", predictionCol="segment"
        ).fit(features)
        if sum(map(bool, model.summary.clusterSizes)) >= min(k, count):
            break
    return model.transform(features).drop("features")
