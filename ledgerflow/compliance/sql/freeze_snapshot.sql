-- The open intervals of the blacklist timeline.
SELECT token, subject, is_blacklisted, from_block AS last_update_block
FROM freeze_timeline
WHERE to_block_excl IS NULL
