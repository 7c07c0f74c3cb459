-- Encounter updates with missing cells as null.
SELECT * REPLACE (CAST(update_id AS BIGINT) AS update_id, make_timestamp(CAST(received_at AS BIGINT)) AS received_at)
FROM (
    SELECT $cells()
    FROM (
        SELECT *
            REPLACE (CAST(update_id AS VARCHAR) AS update_id, CAST(epoch_us(received_at) AS VARCHAR) AS received_at)
        FROM encounter_updates
    )
)
