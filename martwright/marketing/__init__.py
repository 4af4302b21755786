"""Leads and contacts: attribution, mailing lists, and matching product usage to accounts."""
