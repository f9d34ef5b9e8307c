"""Column expressions: custom dimensions, points, funnel stages, time and text."""
