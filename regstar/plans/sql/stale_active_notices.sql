-- Newest-export notices whose validity flag contradicts their end date.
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
newest AS (
    SELECT number, trim(registrikood, (SELECT c FROM ws)) AS registry_code, kehtiv, export_date,
           lower(trim(kehtiv, (SELECT c FROM ws))) AS flag,
           lower(trim(kehtivuse_lopp, (SELECT c FROM ws))) AS end_text
    FROM current_rows
    WHERE export_date = (SELECT max(export_date) FROM current_rows) AND NOT (registrikood IS NULL OR trim(registrikood, (SELECT c FROM ws)) = '' OR registrikood IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))
),
ends AS (
    SELECT *,
           CASE WHEN coalesce(contains(end_text, 'tähtajatu'), false) THEN 'open'
                WHEN (CASE WHEN regexp_full_match(end_text, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') AND NOT suffix(end_text, '.0000') THEN CAST(try_strptime(end_text, '%d.%m.%Y') AS DATE) END) IS NOT NULL THEN 'dated' ELSE 'unknown' END AS end_kind,
           CASE WHEN NOT coalesce(contains(end_text, 'tähtajatu'), false) THEN CASE WHEN regexp_full_match(end_text, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') AND NOT suffix(end_text, '.0000') THEN CAST(try_strptime(end_text, '%d.%m.%Y') AS DATE) END END AS valid_to
    FROM newest
)
SELECT DISTINCT number, registry_code, kehtiv, valid_to, export_date
FROM ends
WHERE (flag = 'aktiivne' AND end_kind = 'dated' AND valid_to < export_date)
   OR (flag = 'kehtetu' AND (end_kind = 'open' OR (end_kind = 'dated' AND valid_to >= export_date)))
