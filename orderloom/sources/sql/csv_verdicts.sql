-- Each data record with its first fault, if any, and whether it is readable.
WITH cells AS (
    SELECT record_id, fields, c.*, fields[position] AS cell, trim(cell, ' ') AS bare,
        count(*) OVER (PARTITION BY record_id) AS width
    FROM csv_fields JOIN table_columns c USING (table_name)
    WHERE line_no != 0
), judged AS (
    SELECT *,
        CASE data_type
            WHEN 'VARCHAR' THEN true
            WHEN 'INTEGER' THEN regexp_full_match(bare, '[+-]?[0-9]+')
                AND try_cast(bare AS INT) IS NOT NULL
            WHEN 'DECIMAL(12,2)' THEN regexp_full_match(bare, '[+-]?[0-9]+(\.[0-9]+)?')
                AND try_cast(bare AS DECIMAL(12,2)) IS NOT NULL
            WHEN 'DECIMAL(18,6)' THEN regexp_full_match(bare, '[+-]?[0-9]+(\.[0-9]+)?')
                AND try_cast(bare AS DECIMAL(18,6)) IS NOT NULL
            ELSE length(bare) = 19 AND try_cast(bare AS TIMESTAMP)::VARCHAR IS NOT DISTINCT FROM bare
        END AS fits,
        CASE WHEN fields IS NULL THEN 1
             WHEN len(fields) != width THEN 2
             WHEN cell IS NOT NULL AND NOT fits THEN 3
             WHEN is_state AND length(cell) > 2 THEN 4
             WHEN is_key AND cell IS NULL THEN 5
        END AS fault
    FROM cells
), first_faults AS (
    SELECT record_id, min(fault) AS fault, arg_min(column_name, fault * 100 + position) AS culprit
    FROM judged
    GROUP BY record_id
)
SELECT f.*, coalesce(fault > 3, true) AS readable,
    ['quoting', 'field_count', 'bad_value', 'long_state', 'null_key'][fault] AS reason,
    CASE WHEN fault > 2 THEN culprit END AS column_name
FROM csv_fields f JOIN first_faults USING (record_id)
