-- Listing dates moved by -14 days, +14 days and one month, written as midnight UTC.
WITH d AS (SELECT DISTINCT first_date, try_strptime(first_date, '%Y_%m_%d')::DATE AS day FROM listed_pages)
SELECT first_date,
       strftime(day - INTERVAL 14 DAY, '%Y-%m-%dT00:00:00Z') AS two_weeks_prior,
       strftime(day + INTERVAL 14 DAY, '%Y-%m-%dT00:00:00Z') AS two_weeks_later,
       strftime(day + INTERVAL 1 MONTH, '%Y-%m-%dT00:00:00Z') AS one_month_later
FROM d
