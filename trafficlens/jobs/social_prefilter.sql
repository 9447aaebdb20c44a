-- Requests whose referer contains a social-platform marker, case-sensitively.
SELECT dt, referer, normalized_host_project AS project, page_id, access_method, year, month, day
FROM pageview_requests
WHERE contains(referer, 'reddit.com') OR contains(referer, 'tiktok') OR contains(referer, 'facebook.com')
   OR contains(referer, 't.co/') OR contains(referer, 'twitter.com') OR contains(referer, 'youtu')
