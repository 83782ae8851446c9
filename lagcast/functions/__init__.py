"""Column expressions: date parsing, money, segments, formatting, templates and models."""
