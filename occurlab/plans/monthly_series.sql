-- monthly_series: DuckDB statement of the same result over the raw-table views; it continues the master build's CTEs.
, per_month AS (
  SELECT last_day(ev_date) AS month_end, count(ev_id) AS events, coalesce(sum(inj_total), 0) AS injured
  FROM master WHERE ev_date IS NOT NULL GROUP BY 1),
span AS (SELECT date_trunc('month', min(month_end)) AS first_m, date_trunc('month', max(month_end)) AS last_m FROM per_month),
months AS (SELECT CAST(m AS DATE) AS m, first_m FROM span, generate_series(first_m, last_m, INTERVAL 1 MONTH) AS g(m))
SELECT last_day(months.m) AS month_end,
       CAST(date_diff('month', first_m, months.m) AS INTEGER) AS t,
       coalesce(p.events, 0) AS events, coalesce(p.injured, 0) AS injured
FROM months LEFT JOIN per_month p ON p.month_end = last_day(months.m)
