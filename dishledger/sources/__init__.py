"""Schemas, extractors and typed records for the three source systems."""
