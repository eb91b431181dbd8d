WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, length(whole) AS n,
           [('0x' || sha256(concat('1:', doc_id))[8 * i + 1:8 * i + 8])::BIGINT FOR i IN range(4)] AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS a, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
           CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm'
                ELSE 'psm' END AS form,
           '<P>' || substr(whole, 1, a) AS p, '<M>' || substr(whole, a + 1, b - a) AS m,
           '<S>' || substr(whole, b + 1) AS s
    FROM drawn
)
SELECT doc_id, n, form, if(form = 'plain', NULL, a) AS prefix_chars, if(form = 'plain', NULL, b - a) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN p || s || m WHEN 'spm' THEN s || p || m ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
