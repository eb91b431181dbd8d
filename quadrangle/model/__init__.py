"""Declarative table schemas and constraints."""
