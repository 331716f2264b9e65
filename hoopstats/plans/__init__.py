"""Read-only planning of which data to fetch and which dates to load."""
