SELECT domain, sum(cnt)::BIGINT AS cnt FROM stored_domains GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
