-- The daily flows, marked where the newest file has a transfer on that day.
SELECT *, date IN (
           SELECT date FROM classified_by_file
           WHERE source_file = (SELECT max(source_file) FROM raw_transfers)) AS reloaded
FROM daily_flows
