SELECT channel, count(*) AS downloads FROM marketing_log WHERE behavior = 'DOWNLOAD' GROUP BY ALL
