WITH RECURSIVE uses AS (
    SELECT DISTINCT user_id, ip FROM login_log WHERE event_type = 'fail' AND user_id IS NOT NULL AND ip <> ''
), spokes AS (
    SELECT user_id, min(user_id) OVER (PARTITION BY ip) AS hub FROM uses
), links AS (
    SELECT user_id AS here, hub AS there FROM spokes UNION SELECT hub, user_id FROM spokes
), reached (user_id, origin) AS (
    SELECT user_id, user_id FROM spokes GROUP BY user_id HAVING min(hub) = user_id
    UNION
    SELECT there, origin FROM reached JOIN links ON here = user_id WHERE there > origin
), members AS (
    SELECT user_id, min(origin) AS ring_id FROM reached GROUP BY user_id
), rings AS (
    SELECT ring_id, count(DISTINCT user_id) AS ring_users, count(DISTINCT ip) AS ring_ips
    FROM members JOIN uses USING (user_id)
    GROUP BY ring_id
)
SELECT user_id, ring_id, ring_users, ring_ips FROM members JOIN rings USING (ring_id)
