"""Column expressions: numeric helpers, calendar labels, mining formulas and measures."""
