SELECT province, ad_id, count(*) AS click_count FROM ad_click_log GROUP BY ALL
