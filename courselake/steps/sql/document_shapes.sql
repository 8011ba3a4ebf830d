SELECT response_id, type_name(doc -> '$.qualificationAttained') AS qualification_type,
       type_name(doc -> '$.relevantJobRoles') AS job_roles_type, type_name(doc -> '$.modeOfTrainings') AS modes_type,
       type_name(doc -> '$.courseRuns') AS runs_type
FROM course_document
