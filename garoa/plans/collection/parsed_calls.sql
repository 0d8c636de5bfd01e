WITH documents AS (
    SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN body::JSON END AS document
    FROM (SELECT DISTINCT * FROM api_calls)
),
members AS (
    SELECT *, coalesce(json_type(document) = 'OBJECT', false) AS answered, document -> if(grain = 'diario',
        'daily', 'hourly') AS found
    FROM documents
),
objects AS (SELECT * EXCLUDE (found), if(json_type(found) = 'OBJECT', found, NULL) AS member FROM members)
SELECT *, coalesce(len(list_distinct([json_array_length(part) FOR part IN json_extract(member, '$.*')
    IF json_type(part) = 'ARRAY'])) > 1, false) AS uneven
FROM objects
