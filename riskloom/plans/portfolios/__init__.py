"""Portfolio positions, users and similarity."""
