"""Streaming versions of the batch jobs. Each applies every micro-batch to the warehouse exactly once."""
