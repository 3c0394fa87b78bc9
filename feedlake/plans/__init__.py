"""Multi-step jobs: the daily run and incident recovery procedures."""
