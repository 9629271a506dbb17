"""Models that predict simulation outcomes from input files."""
