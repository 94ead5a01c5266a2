"""Column expressions for timestamps and prices, including parsing and formatting."""
