SELECT * FROM parsed_job_roles
