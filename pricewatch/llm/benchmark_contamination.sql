-- All five-word shingles of the documents against all those of the items, without any sketch.
WITH texts AS (
    SELECT
        row_number() OVER () AS text_no,
        id,
        is_item,
        regexp_extract_all(lower(regexp_replace(text, '\p{Cf}', '', 'g')), '[\pL\pM\pN]+') AS words
    FROM (
        SELECT doc_id AS id, false AS is_item, text FROM documents
        UNION ALL
        SELECT DISTINCT item_id, true, text FROM benchmark
    )
),
shingles AS (
    SELECT DISTINCT
        text_no,
        id,
        is_item,
        unnest([array_to_string(words[n:n + 4], ' ') FOR n IN range(1, len(words) - 3)]) AS shingle
    FROM texts
),
items AS (
    SELECT *, count(*) OVER (PARTITION BY text_no) AS item_shingles FROM shingles WHERE is_item
)
SELECT
    docs.id AS doc_id,
    items.id AS item_id,
    count(*) AS shared_shingles,
    item_shingles,
    count(*) / item_shingles AS containment
FROM shingles AS docs
JOIN items USING (shingle)
WHERE NOT docs.is_item
GROUP BY docs.text_no, docs.id, items.text_no, items.id, item_shingles
HAVING 5 * count(*) >= 4 * item_shingles
