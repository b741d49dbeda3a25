"""Data quality reports for raw exports, dimensions, quarantined rows and the fact table."""
