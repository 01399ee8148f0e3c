"""Column expressions used by the retail features."""
