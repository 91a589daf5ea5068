"""Skew-resistant query patterns that stay balanced when a hot key holds a large share of the rows.

The operators are built from these instead of plain per-key windows and joins.
"""
