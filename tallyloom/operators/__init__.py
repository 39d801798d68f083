"""Reusable DataFrame transformations with no business-specific logic."""
