"""I/O helpers for source tables and job outputs."""
