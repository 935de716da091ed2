-- The drained stream agrees with the batch snapshot.
SELECT * FROM freeze_snapshot
