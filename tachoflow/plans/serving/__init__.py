"""Catalog tables, views and summaries of the gold metrics for reporting tools."""
