unseen AS (
    SELECT * FROM first_copies
),
merged AS (
    SELECT * FROM first_copies
)
