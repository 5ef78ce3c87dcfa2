-- uses: json_answers
WITH lists AS (
    SELECT seq, answer -> '$[0].data.business.reviews.edges[*]' AS edges
    FROM json_answers WHERE kind = 'reviews_api'
), entries AS (
    SELECT seq, generate_subscripts(edges, 1)::INTEGER AS pos, unnest(edges) AS entry,
        len(edges)::INTEGER AS review_count
    FROM lists
)
SELECT seq, pos,
    if(json_type(entry, '$.node.text.full') IN ('OBJECT', 'ARRAY'), NULL,
       entry ->> '$.node.text.full') AS review_text,
    try_cast(regexp_extract(entry -> '$.node.rating', '^-?[0-9]+$') AS INTEGER) AS rating,
    review_count
FROM entries
