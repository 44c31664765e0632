"""Slicer-aware measures and the datasets for the three dashboard pages."""
