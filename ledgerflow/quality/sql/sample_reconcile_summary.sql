-- The findings of the reconciliation, counted.
SELECT count(*) AS checked_keys, count(*) FILTER (differs) AS differences,
       count(*) FILTER (missing) AS missing_keys, count(*) FILTER (violation) AS violations
FROM sample_reconcile
