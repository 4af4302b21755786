"""Warehouse exports: CSV feeds, backups and development samples."""
