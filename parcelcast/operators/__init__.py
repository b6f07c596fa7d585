"""Reusable DataFrame transformations that stay distributed even when groups are heavily skewed."""
