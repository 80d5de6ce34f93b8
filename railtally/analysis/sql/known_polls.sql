SELECT * FROM announcement_log WHERE fetched_at <= TIMESTAMPTZ '2026-10-25 07:00:00+00'
