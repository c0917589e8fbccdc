"""Metadata reports for a wide dataset, and helpers to filter and enrich it for analysis."""
