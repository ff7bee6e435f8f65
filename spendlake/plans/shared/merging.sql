unseen AS (
    SELECT * FROM first_copies ANTI JOIN stored_events USING (event_id)
),
merged AS (
    SELECT * FROM history UNION ALL BY NAME SELECT * FROM unseen
)
