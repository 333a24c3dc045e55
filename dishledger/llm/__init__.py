"""Text preprocessing for language model training: extraction, filtering, deduplication, mixing and packing.

Documents have an integer `doc_id` and a `text` column; pages have `page_id`, `url` and `html`.
Operators that return input rows preserve all additional columns, regardless of name, except that
output columns overwrite input columns of the same name. All operators process text without
truncation and return no rows for empty input. `jobs` provides a ready-made job for each operator.
"""
