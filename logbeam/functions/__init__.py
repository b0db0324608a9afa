"""Column-level helpers: log formats, text, time and exact arithmetic."""
