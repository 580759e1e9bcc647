"""Sketch-based approximations of aggregations that would otherwise shuffle every distinct value."""
