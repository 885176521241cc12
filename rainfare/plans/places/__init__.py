"""Spatial analysis of pickups and dropoffs on a 0.01-degree grid.

The service area has 40,401 cells, which bounds every per-cell table regardless of trip volume.
"""
