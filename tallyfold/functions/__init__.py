"""Column expressions: calendar parts of epoch times, usage text parsing, report text."""
