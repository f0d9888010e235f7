"""Column expressions for strict JSON and text parsing and timezone-independent timestamp arithmetic."""
