"""Standardization, labeling, classification and aggregation of token transfers."""
