-- The records that would abort a load.
SELECT record_id, batch_no, table_name, reason, column_name, record_text
FROM csv_verdicts
WHERE reason IS NOT NULL
