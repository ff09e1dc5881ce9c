-- Every name of registry codes that held more than one name across the snapshots.
WITH wsr AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c),
cleaned AS (
    SELECT nullif(trim(replace(ariregistri_kood, '"', ''), (SELECT c FROM wsr)), '') AS registry_code, nullif(trim(replace(nimi, '"', ''), (SELECT c FROM wsr)), '') AS company_name, snapshot_date
    FROM register_rows
),
names AS (
    SELECT registry_code, company_name, min(snapshot_date) AS first_snapshot,
           max(snapshot_date) AS last_snapshot, count(DISTINCT snapshot_date) AS snapshot_count
    FROM cleaned
    WHERE registry_code IS NOT NULL AND company_name IS NOT NULL
    GROUP BY registry_code, company_name
)
SELECT * FROM names
WHERE registry_code IN (SELECT registry_code FROM names GROUP BY registry_code HAVING count(*) > 1)
