"""Lightweight models trained on warehouse data to predict what a new source should look like.

Training uses aggregations and inference uses expressions or joins, so each scales like any query.
"""
