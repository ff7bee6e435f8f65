merged AS (
    SELECT * FROM stored_events
)
