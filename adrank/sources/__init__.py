"""Readers and writers at the edges of the jobs."""

from adrank.sources.tables import Tables

__all__ = ["Tables"]
