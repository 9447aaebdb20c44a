-- Zero-padded parts of every partition day and of the day before it.
SELECT DISTINCT make_date(year, month, day) AS date,
       strftime(make_date(year, month, day), '%Y') AS year, strftime(make_date(year, month, day), '%m') AS month,
       strftime(make_date(year, month, day), '%d') AS day,
       strftime(make_date(year, month, day) - INTERVAL 1 DAY, '%m') AS month2,
       strftime(make_date(year, month, day) - INTERVAL 1 DAY, '%d') AS day2
FROM pageview_requests
