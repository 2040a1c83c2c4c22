"""Profile a new source before writing its column mapping and validation rules."""
