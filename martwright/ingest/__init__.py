"""Warehouse ingestion of database extracts, logs, cost exports, spreadsheets and scores."""
