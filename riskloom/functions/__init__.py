"""Column expressions that return null on invalid input, plus NumPy array routines."""
