"""Data cleaning and risk segmentation for credit card customers."""
