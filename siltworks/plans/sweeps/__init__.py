"""Jobs that generate modified input files and complete suites from settings files."""
