-- Trimmed notice registry codes that no register snapshot lists.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c),
wsr AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c),
current_rows AS (
    SELECT e.*
    FROM mtr_export_rows e
    JOIN (
        SELECT source_file, arg_max(delivery, received_at) AS delivery
        FROM mtr_export_rows
        GROUP BY source_file
    ) latest USING (source_file, delivery)
),
keyed AS (
    SELECT trim(registrikood, (SELECT c FROM ws)) AS registry_code, number, export_date
    FROM current_rows
    WHERE NOT (registrikood IS NULL OR trim(registrikood, (SELECT c FROM ws)) = '' OR registrikood IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))
)
SELECT registry_code, count(DISTINCT number) AS notice_count, count(*) AS row_count,
       min(export_date) AS first_export, max(export_date) AS last_export
FROM keyed
WHERE registry_code NOT IN (
    SELECT nullif(trim(replace(ariregistri_kood, '"', ''), (SELECT c FROM wsr)), '') FROM register_rows WHERE nullif(trim(replace(ariregistri_kood, '"', ''), (SELECT c FROM wsr)), '') IS NOT NULL
)
GROUP BY registry_code
