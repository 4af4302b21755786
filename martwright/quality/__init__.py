"""Data tests, volume and freshness checks, and reconciliation between systems."""
