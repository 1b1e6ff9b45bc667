"""Column-level helpers: text cleaning, exact rounding, JSON and variant access."""
