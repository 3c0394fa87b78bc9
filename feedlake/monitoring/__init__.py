"""Monitoring and alerting for runs, tasks and feeds."""
