-- Raw notice registry codes that are not exactly eight ASCII digits.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c),
current_rows AS (
    SELECT e.*
    FROM mtr_export_rows e
    JOIN (
        SELECT source_file, arg_max(delivery, received_at) AS delivery
        FROM mtr_export_rows
        GROUP BY source_file
    ) latest USING (source_file, delivery)
)
SELECT registrikood AS raw_value, count(*) AS row_count,
       regexp_full_match(trim(registrikood, (SELECT c FROM ws)), '[0-9]{8}') AS trimmed_ok
FROM current_rows
WHERE registrikood IS NULL OR NOT regexp_full_match(registrikood, '[0-9]{8}')
GROUP BY registrikood
