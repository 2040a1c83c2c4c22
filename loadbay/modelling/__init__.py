"""Dimensional modelling: keys, dimensions, facts and their history."""
