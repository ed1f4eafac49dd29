"""Column expressions: event rules, metric formulas, UTC calendar arithmetic and strict text parsing."""
