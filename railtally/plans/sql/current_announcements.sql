-- uses: ranked_versions
SELECT * EXCLUDE (load_seq, record_seq, fetched_at, age)
FROM ranked_versions
WHERE age = 1
