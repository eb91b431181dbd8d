"""Data sources and sinks: staged files, stored tables, CSV and scratch space."""
