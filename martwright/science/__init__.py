"""Feature tables, propensity scores and usage segments, trained with Spark ML."""
