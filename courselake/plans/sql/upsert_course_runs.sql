WITH stored AS (
    SELECT course_run_id, _accessed_at, [*COLUMNS(* EXCLUDE (_accessed_at))] AS fields FROM current_course_runs
), merged AS (
    SELECT *, [*COLUMNS(* EXCLUDE (_accessed_at))] AS fields FROM merged_run
)
SELECT merged.* EXCLUDE (fields),
       CASE WHEN stored.fields IS NULL THEN 'inserted'
            WHEN stored.fields IS DISTINCT FROM merged.fields THEN 'updated'
            WHEN stored._accessed_at = merged._accessed_at THEN 'kept'
            ELSE 'refreshed' END AS merge_action
FROM merged LEFT JOIN stored ON stored.course_run_id IS NOT DISTINCT FROM merged.course_run_id
