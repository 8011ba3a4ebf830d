SELECT * FROM job_roles UNION ALL BY NAME SELECT * FROM parsed_job_roles
