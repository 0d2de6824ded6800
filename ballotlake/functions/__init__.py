"""Column expressions: names, district labels and guarded ratios."""
