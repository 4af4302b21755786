"""PySpark jobs for a software company's analytics warehouse, from raw data to reports."""

from datetime import date

__version__ = "0.1.0"

# Reports take an as-of date instead of reading the system clock, so every run is reproducible.
DEFAULT_AS_OF = date(2024, 2, 1)
# The previous run date, which incremental jobs replay when they start from an empty warehouse.
DEFAULT_PREVIOUS_RUN = date(2024, 1, 1)
