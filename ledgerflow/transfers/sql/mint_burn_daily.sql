-- Daily mints and burns of the stable tokens.
WITH marked AS (
    SELECT *, from_addr = '0x' || repeat('0', 40) AS is_mint,
           to_addr = '0x' || repeat('0', 40) AS is_burn
    FROM unique_transfers
    WHERE is_stable
), days AS (
    SELECT token, date, count(*) FILTER (is_mint) AS mints, count(*) FILTER (is_burn) AS burns,
           coalesce(sum(amount_norm) FILTER (is_mint), 0) AS minted,
           coalesce(sum(amount_norm) FILTER (is_burn), 0) AS burned
    FROM marked
    WHERE is_mint OR is_burn
    GROUP BY ALL
)
SELECT *, sum(minted - burned) OVER (PARTITION BY token ORDER BY date) AS supply_change
FROM days
