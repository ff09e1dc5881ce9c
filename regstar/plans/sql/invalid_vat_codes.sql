-- Cleaned VAT numbers that are not 'EE' and nine digits, per registry code.
WITH wsr AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c),
cleaned AS (
    SELECT nullif(trim(replace(ariregistri_kood, '"', ''), (SELECT c FROM wsr)), '') AS registry_code, nullif(trim(replace(kmkr_nr, '"', ''), (SELECT c FROM wsr)), '') AS vat_code, snapshot_date
    FROM register_rows
)
SELECT registry_code, vat_code, min(snapshot_date) AS first_snapshot, max(snapshot_date) AS last_snapshot,
       count(*) AS row_count
FROM cleaned
WHERE vat_code IS NOT NULL AND NOT regexp_full_match(vat_code, 'EE[0-9]{9}')
GROUP BY registry_code, vat_code
