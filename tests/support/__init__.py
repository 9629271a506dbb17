"""Synthetic archives, comparison helpers, and Python reference implementations of jobs that SQL cannot express."""
