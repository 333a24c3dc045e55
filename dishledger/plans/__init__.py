"""End-to-end pipelines: each loads a new warehouse from a folder of feeds and returns the stored result."""
