"""Batch jobs that modify the warehouse: setup, loads, repairs and refreshes."""
