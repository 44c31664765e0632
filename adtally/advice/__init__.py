"""Recommendations for media buyers: budget allocations, anomaly alerts and text summaries."""
