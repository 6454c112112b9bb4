SELECT *
FROM line_corrections
WHERE invoice IS NOT NULL AND stockcode IS NOT NULL
  AND (change_type = 'delete'
       OR (change_type = 'upsert' AND quantity > 0 AND price > 0 AND isfinite(price)))
QUALIFY row_number() OVER (
    PARTITION BY invoice, stockcode ORDER BY changed_at DESC, change_id DESC
) = 1
