SELECT kind, request_key, count(fetch_id) AS attempts, max(fetched_at) AS last_attempt,
    first(message ORDER BY fetched_at DESC, fetch_id DESC) AS message
FROM request_keys LEFT JOIN fetches USING (kind, request_key)
GROUP BY ALL HAVING count(n_points) = 0
