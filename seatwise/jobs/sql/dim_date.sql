WITH cal AS (SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2022-10-01', DATE '2023-05-30', INTERVAL 1 DAY) t(d))
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, CAST(quarter(date) AS BIGINT) AS quarter,
       strftime(date, '%a') AS weekday, CAST(isodow(date) AS INTEGER) AS day_of_week
FROM cal
