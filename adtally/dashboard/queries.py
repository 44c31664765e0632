"""Queries that compute measures and dashboard datasets directly from a folder of exports."""

from pyspark.sql import DataFrame, SparkSession

from adtally.dashboard import datasets, measures, selections
from adtally.functions.cells import UNKNOWN
from adtally.operators.filters import NO_SLICERS, Slicers
from adtally.operators.frames import union_all
from adtally.sources.feeds import FEEDS, STORE, read_input
from adtally.warehouse.rows import read_ads, read_labels_by_day, read_sales


def measure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fourteen base measures as a cube over month, brand and region."""
    ads = read_ads(spark, data_dir, ["brand", "region"])
    sales = read_sales(spark, data_dir, ["brand", "region"])
    return measures.evaluate_measures(
        ads,
        sales,
        measures.BASE_MEASURES,
        ["month_start", "brand", "region"],
        cube=True,
    )


def measures_by_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all seventeen measures for each filter selection made by dashboard users."""
    selection_log = read_input(spark, data_dir, "dashboard_selections")
    ads = read_ads(spark, data_dir, ["brand", "region"])
    sales = read_sales(spark, data_dir, ["brand", "region"])
    return selections.measures_by_selection(ads, sales, selection_log)


def spend_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known country's share of a brand's monthly spend. The denominator includes unknown countries."""
    ads = read_ads(spark, data_dir, ["brand", "region"])
    return measures.spend_share(ads, ["month_start", "brand"]).filter(
        f"region <> '{UNKNOWN}'"
    )


def mom_spend_change(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return each brand's monthly spend, previous calendar month's spend and month-over-month change."""
    dates = union_all(
        read_labels_by_day(spark, data_dir, feed)
        for feed in (FEEDS if slicers.labels else [STORE])
    )
    return measures.mom_spend_change(
        read_ads(spark, data_dir, ["brand", *slicers.labels]), dates, ["brand"], slicers
    )


def executive_kpis(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return the headline KPIs: spend, store revenue, ROI, ROAS and month-over-month spend change."""
    ads = read_ads(spark, data_dir, slicers.labels)
    sales = read_sales(spark, data_dir, slicers.labels)
    return datasets.executive_kpis(ads, sales, slicers)


def daily_trend(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return daily spend and conversions."""
    return datasets.daily_trend(read_ads(spark, data_dir, slicers.labels), slicers)


def top_campaigns_by_spend(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return the top five campaigns by spend, with their conversions and ROAS."""
    return datasets.top_campaigns_by_spend(
        read_ads(spark, data_dir, ["campaign_name", *slicers.labels]), slicers
    )


def status_breakdown(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return spend and attributed revenue by campaign status."""
    return datasets.status_breakdown(
        read_ads(spark, data_dir, ["status", *slicers.labels]), slicers
    )


def brand_spend_mix(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return each brand's spend and its share of total spend."""
    return datasets.brand_spend_mix(
        read_ads(spark, data_dir, ["brand", *slicers.labels]), slicers
    )


def region_matrix(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return spend, spend share, conversions and efficiency ratios for each country."""
    return datasets.region_matrix(
        read_ads(spark, data_dir, ["region", *slicers.labels]), slicers
    )


def channel_revenue(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return gross and net store revenue for each sales channel."""
    return datasets.channel_revenue(
        read_sales(spark, data_dir, ["sales_channel", *slicers.labels]), slicers
    )


def brand_drillthrough(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return the four breakdown page datasets for each brand."""
    ads = read_ads(spark, data_dir, ["brand", "status", "region"])
    sales = read_sales(spark, data_dir, ["brand", "sales_channel", "region"])
    return datasets.brand_drillthrough(ads, sales, slicers)


def campaign_funnel(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return the top ten campaigns by conversions, with their click-through and conversion rates."""
    return datasets.campaign_funnel(
        read_ads(spark, data_dir, ["campaign_name", *slicers.labels]), slicers
    )


def campaign_scatter(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return spend, conversions and ROI for each campaign."""
    return datasets.campaign_scatter(
        read_ads(spark, data_dir, ["campaign_name", *slicers.labels]), slicers
    )


def audience_kpis(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return the audience page KPIs: conversion rate, CPM and click-through rate."""
    return datasets.audience_kpis(read_ads(spark, data_dir, slicers.labels), slicers)
