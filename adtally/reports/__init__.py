"""Reporting views, recurring analyst queries and audits of reported metrics."""
