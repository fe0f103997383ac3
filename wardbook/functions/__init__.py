"""Column expressions for names, timestamps and numbers."""
