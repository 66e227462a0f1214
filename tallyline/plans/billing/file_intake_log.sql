SELECT file_id, feed, accepted, missing_names, coalesce(n_kept, 0) AS n_kept
FROM feed_files
JOIN {{check_file_headers}} USING (file_id)
LEFT JOIN (SELECT file_id, count(*) AS n_kept FROM {{kept_records}} GROUP BY ALL) USING (file_id)
