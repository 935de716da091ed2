-- The twelve standard columns; repeated rows stay.
SELECT * EXCLUDE (source_file) FROM standardized_by_file
