"""Jobs that process environmental sensor readings."""
