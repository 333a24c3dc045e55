"""Warehouse table definitions and the loads that populate the staging and model layers."""
