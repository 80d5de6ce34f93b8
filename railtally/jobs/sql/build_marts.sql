-- uses: stg_train_announcements as current_announcements, fct_train_passages
SELECT * FROM fct_train_passages
