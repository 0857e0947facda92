SELECT behavior, count(*) AS event_count FROM marketing_log GROUP BY ALL
