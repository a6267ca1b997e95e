"""Reading landing data (tables, raw JSON lines) and writing/registering zone tables."""
