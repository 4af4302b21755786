"""Hosted product usage: events, active users, cohorts, runners and the image registry."""
