"""Load, validate and analyse hotel booking events with PySpark."""
