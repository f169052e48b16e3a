-- uses canon
SELECT event_id, url FROM canon WHERE type = 'IssuesEvent' AND url IS NOT NULL AND web_fetched IS NOT TRUE
