-- uses canon
WITH k AS (
    SELECT event_id, created_at, CAST(datesub('month', TIMESTAMPTZ '2011-02-12 00:00:00+00', created_at) AS INTEGER) AS window_index
    FROM canon WHERE created_at >= TIMESTAMPTZ '2011-02-12 00:00:00+00'
)
SELECT event_id, created_at, window_index,
    TIMESTAMPTZ '2011-02-12 00:00:00+00' + to_months(window_index) AS window_start,
    TIMESTAMPTZ '2011-02-12 00:00:00+00' + to_months(window_index + 1) AS window_end
FROM k
