"""Incremental loading of cursor-paginated event feeds into a bronze, silver and gold lakehouse."""

__version__ = "0.1.0"
