"""Star schema tables, constraints, loads and maintenance."""
