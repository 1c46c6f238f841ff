-- uses: clean_observations, observations_at_cutoff
SELECT
    effective_time::DATE AS effective_date,
    count(*) FILTER (side = 'before') AS rows_before,
    count(*) FILTER (side = 'after') AS rows_after,
    count(*) FILTER (side = 'added') AS rows_added,
    count(*) FILTER (side = 'removed') AS rows_removed
FROM (
    SELECT effective_time, 'before' AS side FROM observations_at_cutoff
    UNION ALL
    SELECT effective_time, 'after' FROM clean_observations
    UNION ALL
    SELECT effective_time, 'added' FROM (FROM clean_observations EXCEPT FROM observations_at_cutoff)
    UNION ALL
    SELECT effective_time, 'removed' FROM (FROM observations_at_cutoff EXCEPT FROM clean_observations)
)
GROUP BY effective_date
HAVING rows_added + rows_removed > 0
