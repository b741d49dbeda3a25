"""Business analytics on the fact table."""
