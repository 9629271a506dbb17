"""Sinks for writing job results."""
