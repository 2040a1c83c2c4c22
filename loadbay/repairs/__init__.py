"""Repair jobs for previously loaded data. Like any load, a repair is published atomically."""
