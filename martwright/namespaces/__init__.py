"""Namespace hierarchy: history, lineage, memberships, quotas and subscriptions."""
