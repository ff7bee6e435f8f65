unchecked AS (
    SELECT *, false AS malformed FROM raw_events
)
