"""PII detection and redaction using fixed rules and a boosted-tree classifier for candidate spans."""
