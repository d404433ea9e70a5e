"""Column expressions for strict JSON parsing, UTC timestamps, text and naming."""
