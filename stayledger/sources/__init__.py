"""Data sources and sinks: landed exports, dimension files and warehouse tables."""
