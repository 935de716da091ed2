"""Exact substring deduplication using sharded suffix arrays."""
