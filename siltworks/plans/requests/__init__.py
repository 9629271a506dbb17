"""Jobs that validate, resolve and serve plot requests."""
