"""Batch screening and reports on rule performance."""
