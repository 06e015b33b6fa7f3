"""Readers for input tables and idempotent writers for stored tables."""
