WITH builds AS (
    SELECT * FROM ci_builds
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, _uploaded_at DESC) = 1
), options AS (
    SELECT id, line[:strpos(line, ': ') - 1] AS name,
        nullif(trim(line[strpos(line, ': ') + 2:], ''''), '') AS content,
        if(regexp_full_match(content, '[0-9]{1,9}'), try_cast(content AS INT), NULL) AS number
    FROM builds, unnest(string_split(build_options, chr(10))) AS lines(line)
    WHERE contains(line, ': ')
)
SELECT id, max(content) FILTER (name = 'image') AS image_name,
    max(content) FILTER (name = 'environment') AS environment_name,
    max(number) FILTER (name = 'retry') AS retry_count,
    max(number) FILTER (name = 'timeout') AS timeout_seconds,
    count(name)::INT AS option_count
FROM builds LEFT JOIN options USING (id)
GROUP BY id
