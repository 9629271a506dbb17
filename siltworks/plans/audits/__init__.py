"""Data quality checks that detect missing, duplicate and corrupt data before it is plotted."""
