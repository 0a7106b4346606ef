"""Reusable DataFrame operators: latest versions, checked lookups, windows, medians."""
