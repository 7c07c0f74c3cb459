-- Encounters as bronze stores them.
SELECT
    *, $as_of() AS snapshot_date, $as_of() AS execution_timestamp, 'encounters.csv' AS source_file,
    'bronze_layer_script' AS loaded_by
FROM renamed_encounters
