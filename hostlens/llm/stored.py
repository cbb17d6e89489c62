"""Intermediate results kept in the cluster's shared folder."""

from hostlens.sources.store import stored

__all__ = ["stored"]
