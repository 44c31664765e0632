"""Idempotent incremental loads that update stored tables one batch at a time."""
