"""Continuous loads of arriving source files into warehouse tables."""
