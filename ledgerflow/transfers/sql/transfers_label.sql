-- The standard columns and the types of both parties.
SELECT * EXCLUDE (category, direction) FROM transfers_classify
