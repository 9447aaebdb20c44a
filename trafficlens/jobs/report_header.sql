-- Section title, headings and edit summary of the report of every partition day.
WITH d AS (SELECT DISTINCT make_date(year, month, day) AS date FROM pageview_requests)
SELECT date,
       '== Top articles by platform traffic on ' || strftime(date, '%Y-%m-%d') || ' ==' || chr(10) ||
       'Last updated on ~~~~~' || chr(10) || chr(10) ||
       '{| class="wikitable sortable"' || chr(10) || '!Rank' || chr(10) || '!Platform' || chr(10) ||
       '!Article' || chr(10) || '!Platform traffic ' || strftime(date, '%m-%d') || chr(10) ||
       '!Platform traffic ' || strftime(date - INTERVAL 1 DAY, '%m-%d') || chr(10) ||
       '!All traffic ' || strftime(date, '%m-%d') || chr(10) || '!Watchers' || chr(10) ||
       '!Visiting watchers' || chr(10) AS header,
       'Platform traffic report for ' || strftime(date, '%Y-%m-%d') AS summary
FROM d
