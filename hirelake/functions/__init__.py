"""Column expressions: key text, hire-time parsing and sentinels, warehouse names and types."""
