"""Data sources and sinks: file extracts, databases, the warehouse and scratch storage."""
