"""Token blacklists, official sanctions and spending allowances."""
