-- Notice numbers listed more than once in one file, with their distinct rows.
WITH current_rows AS (
    SELECT e.*
    FROM mtr_export_rows e
    JOIN (
        SELECT source_file, arg_max(delivery, received_at) AS delivery
        FROM mtr_export_rows
        GROUP BY source_file
    ) latest USING (source_file, delivery)
)
SELECT source_file, number, count(*) AS row_count,
       count(DISTINCT (number, ettevotja_nimi, registrikood, kehtivuse_algus, kehtivuse_lopp, kehtiv,
                       tegevusala, tegevusala_liik, lisainfo)) AS distinct_count
FROM current_rows
GROUP BY source_file, number
HAVING count(*) > 1
