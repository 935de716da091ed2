-- What the drained stream has delivered: each classified transfer once.
SELECT DISTINCT * FROM transfers_classify
