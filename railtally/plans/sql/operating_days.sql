-- uses: timed_announcements
SELECT operating_day FROM timed_announcements GROUP BY ALL
