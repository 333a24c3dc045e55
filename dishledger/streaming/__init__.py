"""Structured Streaming jobs over landed feed files.

Late data is never dropped, so these jobs have no watermark. Their state is stored in
warehouse tables with idempotent merges, so reprocessing a batch has no further effect.
"""
