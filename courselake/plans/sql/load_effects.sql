-- Which pages a load takes, and what merging and compacting leave.

CREATE VIEW loaded_page AS
    SELECT response_id, max(_accessed_at) OVER crawl AS crawled_at
    FROM judged_page
    WINDOW crawl AS (PARTITION BY crawl_id)
    QUALIFY bool_and(coalesce(len(result_groups), 0) > 0) OVER (crawl ORDER BY page_offset);

CREATE VIEW merged_run AS
    SELECT DISTINCT ON (course_run_id) *
    FROM (SELECT * FROM course_runs UNION ALL SELECT * EXCLUDE (response_id, run_index) FROM parsed_course_runs)
    ORDER BY _accessed_at DESC, COLUMNS(*) NULLS FIRST;

CREATE VIEW log_sizes AS
    SELECT * FROM (VALUES
        ('courses', (SELECT count(*) FROM courses), (SELECT count(*) FROM current_courses)),
        ('training_areas', (SELECT count(*) FROM training_areas), (SELECT count(*) FROM current_training_areas)),
        ('course_languages', (SELECT count(*) FROM course_languages), (SELECT count(*) FROM current_course_languages)),
        ('initiative_tags', (SELECT count(*) FROM initiative_tags), (SELECT count(*) FROM current_initiative_tags)),
        ('course_details', (SELECT count(*) FROM course_details), (SELECT count(*) FROM current_course_details)),
        ('job_roles', (SELECT count(*) FROM job_roles), (SELECT count(*) FROM current_job_roles)),
        ('mode_of_trainings', (SELECT count(*) FROM mode_of_trainings),
               (SELECT count(*) FROM current_mode_of_trainings)),
        ('course_runs', (SELECT count(*) FROM course_runs), (SELECT count(*) FROM current_course_runs)),
        ('trainers', (SELECT count(*) FROM trainers), (SELECT count(*) FROM current_trainers))
    ) AS counts (table_name, rows_before, rows_after);
