WITH mart AS ${daily_trends}, days AS (
    SELECT date, coalesce(daily_revenue, 0) AS daily_revenue
    FROM (
        SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM mart
    )
    LEFT JOIN mart USING (date)
)
SELECT d.date,
       d.daily_revenue,
       quantile_disc(earlier.daily_revenue, 0.5) AS usual_revenue,
       if(d.daily_revenue > usual_revenue, 'high', 'low') AS direction
FROM days d JOIN days earlier ON d.date - earlier.date IN (7, 14, 21, 28, 35, 42, 49, 56)
GROUP BY d.date, d.daily_revenue
HAVING count(*) = 8 AND (d.daily_revenue > 2 * usual_revenue OR 2 * d.daily_revenue < usual_revenue)
