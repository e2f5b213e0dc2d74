"""Audience models trained on the strictly cleaned viewing tables."""
