-- One notice per recipient.
WITH recipients AS (
    SELECT address, attachment_path,
           nullif(regexp_extract(attachment_path, '[^/\\]*$'), '') AS attachment_name,
           [entry FOR entry IN coalesce(cc, []) IF regexp_matches(entry, '{{non_space}}')] AS copies
    FROM notice_recipients
)
SELECT address,
       CASE WHEN file_name IS NULL THEN 'missing_report'
            WHEN client IS NULL THEN 'missing_client' ELSE 'ready' END AS status,
       client,
       'avisos@acme.example' AS sender,
       'Restricted products (14/03/2025)' AS subject,
       'Hello, ' || replace(replace(replace(client, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '!'
           AS body,
       coalesce(array_to_string(copies, ', '), '') AS cc_header,
       list_prepend(address, copies) AS envelope,
       attachment_path, attachment_name
FROM recipients LEFT JOIN {{report_manifest_scan}} ON file_name = attachment_name
