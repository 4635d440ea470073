"""Reusable DataFrame -> DataFrame steps: cleaning, profiling, joins and aggregates,
window functions (including skew-safe running statistics) and MLlib models."""
