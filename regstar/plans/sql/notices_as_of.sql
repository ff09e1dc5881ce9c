-- Distinct rows of the latest export on or before 2024-09-05.
WITH current_rows AS (
    SELECT e.*
    FROM mtr_export_rows e
    JOIN (
        SELECT source_file, arg_max(delivery, received_at) AS delivery
        FROM mtr_export_rows
        GROUP BY source_file
    ) latest USING (source_file, delivery)
)
SELECT DISTINCT export_date, number, ettevotja_nimi, registrikood, kehtivuse_algus, kehtivuse_lopp,
       kehtiv, tegevusala, tegevusala_liik, lisainfo
FROM current_rows
WHERE export_date = (SELECT max(export_date) FROM current_rows WHERE export_date <= DATE '2024-09-05')
