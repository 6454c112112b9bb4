SELECT *,
       CASE WHEN quantity IS NULL THEN 'missing_quantity'
            WHEN quantity <= 0 THEN 'nonpositive_quantity'
            WHEN price IS NULL THEN 'missing_price'
            WHEN NOT isfinite(price) THEN 'nonfinite_price'
            ELSE 'nonpositive_price'
       END AS reason
FROM (SELECT * FROM bronze_lines EXCEPT ALL SELECT * FROM ${filter_valid_lines})
