"""Staging logic shared across jobs: current records, valid events and reportable charges."""
