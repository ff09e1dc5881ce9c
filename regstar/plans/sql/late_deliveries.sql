-- Every delivered notice file with its arrival, flagged late or replaced.
WITH per AS (
    SELECT source_file, delivery, max(export_date) AS export_date,
           max(received_at) AS received_at, count(*) AS row_count
    FROM mtr_export_rows
    GROUP BY source_file, delivery
)
SELECT p.source_file, p.delivery, p.export_date, p.received_at, p.row_count,
       EXISTS (SELECT 1 FROM per q WHERE q.export_date > p.export_date AND q.received_at < p.received_at) AS is_late,
       EXISTS (SELECT 1 FROM per q WHERE q.source_file = p.source_file AND q.received_at > p.received_at) AS is_replaced
FROM per p
