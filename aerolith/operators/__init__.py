"""Reusable DataFrame operators: newest row per key, skew-safe sequence
steps (previous/next row, carry-forward, as-of attach) and time holds."""
