"""Reusable DataFrame steps: lookups, de-duplication, keys, merges, intervals."""
