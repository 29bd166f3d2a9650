"""Column expressions for exact numbers, strict JSON and timezone-independent time arithmetic."""
