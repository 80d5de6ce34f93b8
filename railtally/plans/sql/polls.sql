SELECT * FROM announcement_log
