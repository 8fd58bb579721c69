"""Jobs that modify stored tables: reconciliation runs, checks, gap reports and the workflows built on them."""
