"""Column expressions for timestamps, exact ratios, attribution weights, KPIs and text parsing."""
