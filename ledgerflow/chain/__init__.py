"""Blocks and contract event logs."""
