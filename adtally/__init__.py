"""Cleaning, modelling and analysis of advertising spend and online-store sales on Spark."""

__version__ = "0.1.0"
