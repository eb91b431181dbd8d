"""Generic distributed operators, independent of the campus event model."""
