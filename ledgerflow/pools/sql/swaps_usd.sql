-- Both sides of each swap in dollars.
SELECT * EXCLUDE (basis) FROM swap_valuations WHERE basis = 'listed'
