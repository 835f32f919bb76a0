"""Column expressions: key splitting, labels, bands, strict aggregates and headers."""
