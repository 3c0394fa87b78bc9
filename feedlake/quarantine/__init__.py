"""Reporting, triage, migration between stores and replay of quarantined records."""
