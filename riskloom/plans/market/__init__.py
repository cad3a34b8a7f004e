"""Stock-level analytics: market panels, factors, data quality and factor research."""
