"""Readers that parse raw inputs into typed rows, and the persisted tables that jobs write to."""
