"""Column-expression helpers (calendar, rounding, box geometry, colours)."""
