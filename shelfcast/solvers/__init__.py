"""Lightweight NumPy solvers that run per series inside a Spark task."""
