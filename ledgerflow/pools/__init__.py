"""DEX pool swaps, reserves and liquidity."""
