"""Text corpus preparation for LLM training: identification, filtering, deduplication, formatting and packing.

Documents are rows with an integer `doc_id` and a `text` column. Operators that add columns overwrite any with
the same name and preserve all others. Nothing else in the library depends on this subpackage.
"""
