WITH paused AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) >= INTERVAL 30 MINUTE, TRUE) AS starts
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM paused
)
SELECT
    user_id, visit, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS events,
    count(*) FILTER (WHERE event_type = 'error') AS errors,
    CASE max(CASE event_type WHEN 'view' THEN 1 WHEN 'click' THEN 2 WHEN 'signup' THEN 3 WHEN 'purchase' THEN 4 END)
        WHEN 1 THEN 'view' WHEN 2 THEN 'click' WHEN 3 THEN 'signup' WHEN 4 THEN 'purchase' END AS furthest_step,
    count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
    coalesce(sum(value::DECIMAL(18, 2)) FILTER (WHERE event_type = 'purchase'), 0)::DECIMAL(38, 2) AS purchase_value
FROM numbered GROUP BY user_id, visit
