present AS (
    SELECT * EXCLUDE (event_id, entity_id, source, event_type, country, impressions, clicks, cost, event_timestamp),
        CASE WHEN NOT list_contains(missing_tokens,
            COLUMNS('^(event_.*|entity_id|source|country|impressions|clicks|cost)$'))
            THEN COLUMNS('^(event_.*|entity_id|source|country|impressions|clicks|cost)$') END AS '\1'
    FROM (
        SELECT *, ['', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
                   'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'] AS missing_tokens
        FROM unchecked)
),
time_parts AS (
    SELECT *,
        regexp_extract(trim(event_timestamp, ' '),
            '^(.*?)(?:([T ])([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d{1,9}))?)?'
                || '(Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))?)?$',
            ['day', 'gap', 'hours', 'minutes', 'seconds', 'fraction', 'zone']) AS part
    FROM present
),
typed AS (
    SELECT * EXCLUDE (impressions, clicks, cost, event_id, event_timestamp, part, missing_tokens),
        CASE WHEN regexp_matches(event_id, '[^\p{Z}\t-\r\x{85}\x{1C}-\x{1F}]') THEN event_id END AS event_id,
        CASE WHEN regexp_full_match(COLUMNS('^(impressions|clicks|cost)$'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(COLUMNS('^(impressions|clicks|cost)$') AS DOUBLE))
            THEN try_cast(COLUMNS('^(impressions|clicks|cost)$') AS DOUBLE) END AS '\1',
        timezone('UTC', CASE
                WHEN regexp_full_match(part.day, '\d{4}-\d\d-\d\d') THEN try_strptime(part.day, '%Y-%m-%d')
                WHEN part.gap = 'T' OR part.fraction <> '' OR part.zone <> '' THEN NULL
                WHEN regexp_full_match(part.day, '\d{8}') THEN try_strptime(part.day, '%Y%m%d')
                WHEN regexp_full_match(part.day, '\d{4}/\d\d?/\d\d?') THEN try_strptime(part.day, '%Y/%m/%d')
                WHEN regexp_full_match(part.day, '\d\d?/\d\d?/\d{4}')
                    THEN try_strptime(part.day, ['%m/%d/%Y', '%d/%m/%Y'])
                WHEN regexp_full_match(part.day, '[A-Za-z]{3} \d\d?, \d{4}') THEN try_strptime(part.day, '%b %d, %Y')
                WHEN regexp_full_match(part.day, '\d\d? [A-Za-z]{3} \d{4}') THEN try_strptime(part.day, '%d %b %Y')
            END
            + to_hours(('0' || part.hours)::INT) + to_minutes(('0' || part.minutes)::INT)
            + to_seconds(('0' || part.seconds)::INT) + to_microseconds(rpad(part.fraction, 6, '0')::INT)
            - to_minutes(if(part.zone[1] = '-', -1,
                1) * (('0' || part.zone[2:3])::INT * 60 + ('0' || part.zone[5:6])::INT))
        ) AS event_timestamp
    FROM time_parts
),
checked AS (
    SELECT *,
        concat_ws('; ',
            CASE WHEN event_id IS NULL THEN 'missing event_id' END,
            CASE WHEN coalesce(impressions, -1) < 0 THEN 'invalid impressions' END,
            CASE WHEN coalesce(clicks, -1) < 0 THEN 'invalid clicks' END,
            CASE WHEN coalesce(cost, -1) < 0 THEN 'invalid cost' END,
            CASE WHEN clicks > impressions THEN 'clicks greater than impressions' END,
            CASE WHEN event_timestamp IS NULL THEN 'invalid event_timestamp' END,
            CASE WHEN malformed THEN 'malformed row' END) AS rejection_reason,
        rejection_reason = '' AS is_valid,
        timezone('UTC', event_timestamp)::DATE AS event_date,
        coalesce(clicks / nullif(impressions, 0), 0) AS ctr,
        coalesce(cost / nullif(clicks, 0), 0) AS cpc
    FROM typed
),
valid AS (
    SELECT * FROM checked WHERE is_valid
),
first_copies AS (
    SELECT * FROM valid QUALIFY arrival_id = min(arrival_id) OVER (PARTITION BY event_id)
)
