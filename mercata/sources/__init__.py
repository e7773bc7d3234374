"""Table readers, typed CSV input/output and stored-page extraction."""

from .tables import Marketplace, latest_versions, read_table

__all__ = ["Marketplace", "latest_versions", "read_table"]
