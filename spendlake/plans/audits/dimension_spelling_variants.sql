SELECT dimension, spelling,
    first(spelling) OVER (
        PARTITION BY dimension, translate(trim(spelling, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz')
        ORDER BY count(*) DESC, spelling) AS preferred_spelling,
    count(*) AS events, sum(cost) AS cost
FROM stored_events UNPIVOT (spelling FOR dimension IN (entity_id, source, event_type, country))
GROUP BY dimension, spelling QUALIFY spelling <> preferred_spelling
