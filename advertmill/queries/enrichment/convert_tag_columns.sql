-- uses: tag_all_dictionaries
WITH lists AS (
    SELECT job_id, tag_column,
        [trim(piece) FOR piece IN string_split(written, ':') IF trim(piece) != ''] AS labels
    FROM (UNPIVOT tag_all_dictionaries ON skill, programming, qualification
          INTO NAME tag_column VALUE written)
), places AS (
    SELECT *, unnest(generate_series(least(len(labels), 1), len(labels)))::INTEGER AS tag_no
    FROM lists
)
SELECT job_id, tag_column, tag_no, labels[tag_no] AS label, len(labels)::INTEGER AS tag_count,
    coalesce(array_to_string(labels, ':'), '') AS tags
FROM places
