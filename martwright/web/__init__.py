"""Clickstream: validated events, page views, sessions, funnels and the behaviour star schema."""
