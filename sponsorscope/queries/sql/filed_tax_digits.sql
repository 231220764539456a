SELECT DISTINCT employer_key AS filer, regexp_replace(employer_fein, '\D', '', 'g')[-4:] AS digits
FROM stage_applications
