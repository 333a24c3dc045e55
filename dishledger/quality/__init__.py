"""Data quality checks and audits that identify feed records a load would reject, skip or defer."""
