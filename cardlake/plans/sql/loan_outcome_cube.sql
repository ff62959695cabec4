SELECT lower(gender) AS gender, lower(married) AS married, lower(education) AS education,
       grouping(lower(gender)) = 1 AS all_gender, grouping(lower(married)) = 1 AS all_married,
       grouping(lower(education)) = 1 AS all_education,
       count(*) AS applications, count(*) FILTER (WHERE lower(application_status) = 'y') AS approved
FROM loans GROUP BY CUBE (lower(gender), lower(married), lower(education))
