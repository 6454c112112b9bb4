SELECT column_name, null_count, ((20000 * null_count + n) // (2 * n)) / 100 AS null_pct
FROM (
    UNPIVOT (SELECT count(*) AS n, count(*) - count(COLUMNS(*)) FROM bronze_lines)
    ON COLUMNS(* EXCLUDE (n)) INTO NAME column_name VALUE null_count
)
WHERE null_count > 0
