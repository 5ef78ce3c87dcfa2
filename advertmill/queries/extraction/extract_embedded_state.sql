WITH pages AS (
    SELECT DISTINCT seq, kind, body FROM responses
    WHERE status = 200 AND kind IN ('search_page', 'job_page')
), scripts AS (
    SELECT seq, kind, list_filter(
        regexp_extract_all(body,
            '(?is)<!--.*?(?:-->|$)|<style\b.*?(?:</style|$)|<script\b.*?(?:</script|$)'),
        lambda block: regexp_matches(block,
            '^(?i:<script\b[^>]*\sdata-automation)=["'']server-state["'']')) AS blocks
    FROM pages
), lines AS (
    SELECT seq, kind, unnest(['SK_DL', 'REDUX_DATA']) AS marker,
        flatten(list_transform(blocks, lambda block: regexp_split_to_array(
            regexp_replace(block, '(?i)^<[^>]*>|</script$', '', 'g'), '[\r\n]'))) AS lines
    FROM scripts
)
SELECT seq, marker, kind,
    replace(regexp_extract(list_filter(lines, lambda l: contains(l, marker))[-1], '= (.*);', 1),
            'undefined', 'null') AS state_json
FROM lines
WHERE json_type(if(json_valid(state_json), state_json, 'null')) = 'OBJECT'
