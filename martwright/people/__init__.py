"""Headcount, promotions and hiring."""
