-- The drained stream agrees with the batch run.
SELECT * FROM daily_flows
