-- The row counts of the standard lookups, which a layout must not change.
SELECT query_name, found AS rows_before, found AS rows_after
FROM (
    SELECT 'join_count' AS query_name, pair_count AS found FROM patient_encounter_count
    UNION ALL SELECT 'filter_equals', count(*) FROM patient_initiated_visits
    UNION ALL SELECT 'filter_contains', count(*) FROM hospitalization_mentions
    UNION ALL SELECT 'union_all', count(*) FROM outreach_list
    UNION ALL SELECT 'union_distinct', count(*) FROM distinct_outreach_list
)
