"""I/O for the API, its response pages, the raw lake, stored tables and the catalog."""
