"""Reusable DataFrame transformations that stay parallel under heavy data skew."""
