"""Idempotent, resumable batch jobs that read inputs and write tables."""
