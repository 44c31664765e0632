"""Backfills that replay all exports in a directory through each streaming job."""

from pyspark.sql import DataFrame, SparkSession

from adtally.streaming.alerts import AnomalyAlerts
