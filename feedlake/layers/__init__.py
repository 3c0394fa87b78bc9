"""Layers downstream of bronze: the typed silver view and the daily gold table."""
