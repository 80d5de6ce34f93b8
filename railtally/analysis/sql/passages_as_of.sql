-- uses: known_polls as polls, fct_train_passages
SELECT * FROM fct_train_passages
