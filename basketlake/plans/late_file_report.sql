-- Files that arrived more than 24 hours after the first file of their drop.
WITH files AS (
    SELECT file_path, regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS drop_path,
           min(landed_at) AS landed_at
    FROM landing_lines GROUP BY file_path
),
first_arrival AS (
    SELECT drop_path, min(landed_at) AS first_arrival FROM files GROUP BY drop_path
)
SELECT f.file_path, f.drop_path, f.landed_at,
       (epoch_us(f.landed_at) - epoch_us(a.first_arrival)) / 3600000000.0 AS delay_hours
FROM files f JOIN first_arrival a USING (drop_path)
WHERE (epoch_us(f.landed_at) - epoch_us(a.first_arrival)) / 3600000000.0 > 24
