"""Column builders: business rules, key parsing and exact money arithmetic."""
