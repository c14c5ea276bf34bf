-- Each record of a known table with the list of its fields, which is null for broken quoting.
WITH ended AS (
    SELECT *,
        if(line_no = 0 AND starts_with(record_text, chr(65279)), record_text[2:], record_text)
            || ',' AS text
    FROM csv_records
    WHERE table_name IN (SELECT table_name FROM table_columns)
), cut AS (
    SELECT *, regexp_extract_all(text, '("([^"]|"")*"|[^,"\r\n]*),') AS pieces FROM ended
)
SELECT * EXCLUDE (text, pieces),
    CASE WHEN array_to_string(pieces, '') = text THEN [
        CASE WHEN piece = ',' THEN NULL
             WHEN piece[1] != '"' THEN piece[:-2]
             ELSE regexp_replace(replace(piece[2:-3], '""', '"'), '\r\n?', chr(10), 'g')
        END FOR piece IN pieces
    ] END AS fields
FROM cut
