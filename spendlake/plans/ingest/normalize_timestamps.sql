-- uses: raw_input, checking
SELECT arrival_id, event_timestamp, event_date,
    replace(strftime(timezone('UTC', event_timestamp), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS iso_text
FROM checked
