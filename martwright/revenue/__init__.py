"""Recurring revenue: the monthly fact table, revenue movements, retention, renewals and pricing."""
