"""Run planning based on the data dictionaries of two databases with any number of tables.

A dictionary DataFrame has one row per `table_name` and `side`, with `table_kind`, `num_rows`, `last_analyzed` and
the arrays `column_defs`, `key_defs` and `fk_defs`. A configuration DataFrame has one row per `table_name`.
"""
