"""Reusable DataFrame transformations that stay correct and balanced under heavy key skew."""
