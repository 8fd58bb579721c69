"""Audit trail tables, reports, duration forecasts and retention."""
