"""Column expressions: time, JSON, coordinates and traffic metrics."""
