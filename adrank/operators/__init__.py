"""Reusable DataFrame steps the jobs are composed of."""
