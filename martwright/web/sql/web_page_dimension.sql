SELECT page_urlhost, page_urlpath,
    rtrim(regexp_replace(
        page_urlpath, '[0-9]{4}/[0-9]{2}/[0-9]{2}/|^[^a-zA-Z]*|[0-9]|-/+|\.html$|/$', '', 'g'
    ), '/') AS clean_url_path,
    split_part(clean_url_path, '/', 1) AS page_group,
    split_part(clean_url_path, '/', 2) AS page_type,
    split_part(clean_url_path, '/', 3) AS page_sub_type,
    min(collector_tstamp) AS first_seen_at, max(collector_tstamp) AS last_seen_at
FROM web_events WHERE page_urlhost IS NOT NULL AND page_urlpath IS NOT NULL
GROUP BY 1, 2
