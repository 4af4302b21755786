"""Configuration-driven execution of model DAGs and usage counter sets."""
