-- Per source file name: files, late files and arrival delay within their drops.
WITH files AS (
    SELECT file_path, regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS drop_path,
           regexp_extract(file_path, '([^/]*)$', 1) AS file_name, min(landed_at) AS landed_at
    FROM landing_lines GROUP BY file_path
),
delays AS (
    SELECT f.*, (epoch_us(f.landed_at) - epoch_us(min(f.landed_at) OVER (PARTITION BY f.drop_path)))
                / 3600000000.0 AS delay_hours
    FROM files f
)
SELECT file_name, count(*) AS files, count_if(delay_hours > 24) AS late_files,
       avg(delay_hours) AS mean_delay_hours, max(delay_hours) AS max_delay_hours
FROM delays GROUP BY file_name
