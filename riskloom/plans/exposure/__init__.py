"""Portfolio exposures: weighted means of stock factors over each portfolio's long positions."""
