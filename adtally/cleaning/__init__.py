"""Cleaning of raw export rows, with an audit of everything dropped or repaired."""
