-- Per delivered notice file: rows, rows missing a registry code, rows kept.
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c)
SELECT source_file, delivery, count(*) AS row_count,
       count(*) FILTER (WHERE (registrikood IS NULL OR trim(registrikood, (SELECT c FROM ws)) = '' OR registrikood IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS missing_key_count,
       count(*) - count(*) FILTER (WHERE (registrikood IS NULL OR trim(registrikood, (SELECT c FROM ws)) = '' OR registrikood IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'))) AS kept_count
FROM mtr_export_rows
GROUP BY source_file, delivery
