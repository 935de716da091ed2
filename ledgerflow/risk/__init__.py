"""Peg and censorship risk: features, scores, warning signals and baseline models."""
