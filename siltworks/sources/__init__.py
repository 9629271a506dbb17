"""Readers and parsers that turn stored tables and raw files into typed DataFrames."""
