"""Jobs that process all XML input files in the archive."""
