WITH paused AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) >= INTERVAL 30 MINUTE, TRUE) AS starts
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM paused
), visits AS (
    SELECT min(ts) AS started_at, list(event_type) AS types, sum(value::DECIMAL(18, 2)) FILTER (WHERE event_type = 'purchase') AS bought
    FROM numbered GROUP BY user_id, visit
)
SELECT
    date_trunc('week', started_at)::DATE AS week, count(*) AS visits,
    count(*) FILTER (WHERE list_has_any(types, ['view', 'click', 'signup', 'purchase'])) AS viewing_visits,
    count(*) FILTER (WHERE list_has_any(types, ['click', 'signup', 'purchase'])) AS clicking_visits,
    count(*) FILTER (WHERE list_has_any(types, ['signup', 'purchase'])) AS signup_visits,
    count(*) FILTER (WHERE list_contains(types, 'purchase')) AS purchase_visits,
    count(*) FILTER (WHERE list_contains(types, 'error')) AS error_visits,
    coalesce(sum(bought), 0)::DECIMAL(38, 2) AS purchase_value,
    count(*) FILTER (WHERE list_contains(types, 'purchase')) / count(*) AS purchase_share
FROM visits GROUP BY week
