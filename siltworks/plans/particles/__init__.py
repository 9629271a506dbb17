"""Jobs that process particle tables, regardless of the run's setup."""
