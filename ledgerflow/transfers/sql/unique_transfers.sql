-- Each classified transfer once, with its date and whether its token is stable.
SELECT DISTINCT c.* EXCLUDE (source_file), is_stable
FROM classified_by_file c
JOIN token_configs ON symbol = token
