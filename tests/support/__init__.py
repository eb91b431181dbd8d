"""Test helpers and synthetic data."""
