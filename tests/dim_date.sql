WITH spine AS (
  SELECT CAST(DATE '1990-01-01' + CAST(i AS INTEGER) AS DATE) AS d FROM range(10000) t(i)
)
SELECT d AS date_key, d AS full_date, CAST(year(d) AS INTEGER) AS year,
       CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, CAST(dayofyear(d) AS INTEGER) AS day_of_year,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year, CAST(quarter(d) AS INTEGER) AS quarter,
       CASE WHEN dayofweek(d) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       CASE WHEN month(d) IN (12, 1, 2) THEN 'Winter' WHEN month(d) IN (3, 4, 5) THEN 'Spring'
            WHEN month(d) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season,
       monthname(d) AS month_name, dayname(d) AS day_name, 'Q' || quarter(d) AS quarter_name,
       year(d) || '-' || lpad(CAST(month(d) AS VARCHAR), 2, '0') AS year_month,
       year(d) || '-Q' || quarter(d) AS year_quarter,
       month(d) = 1 AND day(d) = 1 AS is_new_year, month(d) = 12 AND day(d) = 31 AS is_year_end,
       day(d) = 1 AS is_month_start, d = last_day(d) AS is_month_end
FROM spine
WHERE d <= DATE '2030-12-31'
