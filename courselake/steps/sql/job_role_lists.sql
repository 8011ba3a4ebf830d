SELECT * RENAME (roles AS job_roles) FROM document_roles
