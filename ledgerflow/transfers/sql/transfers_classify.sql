-- The labeled columns with category and direction.
SELECT * EXCLUDE (source_file, date) FROM classified_by_file
