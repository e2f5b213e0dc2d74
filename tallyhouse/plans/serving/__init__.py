"""Serving layer: query published views and lookups from a new session after their jobs finish."""
