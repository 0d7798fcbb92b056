"""Column expressions for text, dates, URIs, CSV and JSON."""
