"""Column expressions for numbers, text, paths, log markers, soil mechanics and XML."""
