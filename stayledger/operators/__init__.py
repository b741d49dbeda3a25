"""Reusable DataFrame transformations: type casting, validation, enrichment and skew-safe joins and windows."""
