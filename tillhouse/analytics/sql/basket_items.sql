SELECT DISTINCT invoice, stockcode
FROM ${purchases}
WHERE invoice IS NOT NULL AND stockcode IS NOT NULL
