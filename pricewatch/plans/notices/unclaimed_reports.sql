-- Stored reports that no recipient names.
WITH wanted AS (
    SELECT address, regexp_extract(attachment_path, '[^/\\]*$') AS name FROM notice_recipients
)
SELECT file_name, data_rows, count(address) AS near_recipients, min(address) AS near_address
FROM {{report_manifest_scan}} LEFT JOIN wanted ON lower(name) = lower(file_name)
GROUP BY ALL
HAVING count(*) FILTER (name = file_name) = 0
