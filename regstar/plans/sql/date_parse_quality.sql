-- Per notice file: start dates that do not parse, and open, dated and unknown ends.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c),
current_rows AS (
    SELECT e.*
    FROM mtr_export_rows e
    JOIN (
        SELECT source_file, arg_max(delivery, received_at) AS delivery
        FROM mtr_export_rows
        GROUP BY source_file
    ) latest USING (source_file, delivery)
),
ends AS (
    SELECT source_file, kehtivuse_algus, lower(trim(kehtivuse_lopp, (SELECT c FROM ws))) AS end_text
    FROM current_rows
)
SELECT source_file, count(*) AS row_count,
       count(*) FILTER (WHERE (CASE WHEN regexp_full_match(kehtivuse_algus, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') AND NOT suffix(kehtivuse_algus, '.0000') THEN CAST(try_strptime(kehtivuse_algus, '%d.%m.%Y') AS DATE) END) IS NULL) AS start_unknown,
       count(*) FILTER (WHERE contains(end_text, 'tähtajatu')) AS end_open,
       count(*) FILTER (WHERE NOT coalesce(contains(end_text, 'tähtajatu'), false)
                          AND (CASE WHEN regexp_full_match(end_text, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') AND NOT suffix(end_text, '.0000') THEN CAST(try_strptime(end_text, '%d.%m.%Y') AS DATE) END) IS NOT NULL) AS end_dated,
       count(*) FILTER (WHERE NOT coalesce(contains(end_text, 'tähtajatu'), false)
                          AND (CASE WHEN regexp_full_match(end_text, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') AND NOT suffix(end_text, '.0000') THEN CAST(try_strptime(end_text, '%d.%m.%Y') AS DATE) END) IS NULL) AS end_unknown
FROM ends
GROUP BY source_file
