"""Persist tables, cursors and intermediate results in storage shared by all executors."""
