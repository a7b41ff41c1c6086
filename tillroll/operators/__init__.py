"""Reusable DataFrame operators: running totals and rank counts, as-of join, change versions,
heavy hitters and connected components."""
