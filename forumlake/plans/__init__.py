"""Distributed building blocks that are robust to data skew."""
