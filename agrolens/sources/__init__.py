"""Readers of the input tables and of the three recorded feeds."""
