"""Reusable DataFrame operators, parameterized by keys, column widths and table definitions."""
