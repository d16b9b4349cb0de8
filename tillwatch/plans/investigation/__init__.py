"""Analyses of recorded fraud for investigators."""
