"""Staging layer: check schemas, then conform, validate and combine raw data for the warehouse."""
