"""Column expressions: CSV and JSON decoding, name rules, time arithmetic."""
