"""Data profiling of the raw viewing and retail exports, before cleaning."""
