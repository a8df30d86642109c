SELECT d.year, d.month, printf('%d-%02d', d.year, d.month) AS period,
       d.month_name || ' ' || d.year AS label, CAST(sum(f.quantity) AS BIGINT) AS units
FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id
WHERE d.year BETWEEN 2023 AND 2026
GROUP BY d.year, d.month, d.month_name
ORDER BY d.year, d.month LIMIT 18
