"""Portfolio industry allocation analysis."""
