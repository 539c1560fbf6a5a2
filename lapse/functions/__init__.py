"""Column-level helpers: date parsing, month-boundary tests, flags and safe arithmetic."""
