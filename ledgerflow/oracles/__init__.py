"""USD prices reported by on-chain oracles."""
