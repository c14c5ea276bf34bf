SELECT * FROM ingest_all_batches QUALIFY batch_no = max(batch_no) OVER ()
