"""Compact, mergeable sketches for approximate queries with stated error bounds."""
