"""Jobs that relate run results to their input settings."""
