"""Quality filtering by fixed rules and robust outlier detection, in built-in functions only."""
