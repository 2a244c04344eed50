"""Continuous versions of cleaning, cell decoding and keyword lookups."""
