"""Data sources and sinks: raw landing tables, databases, CSV files and warehouse tables."""
