"""Warehouse jobs: traffic (behaviour log), facts and dimensions (change
stream), window summaries and reports."""
