WITH placed AS (
    SELECT role_family, role_label, role_group,
           row_number() OVER (ORDER BY list_position([
               'data_analyst', 'bi_analyst', 'data_engineer', 'analytics_engineer', 'data_scientist',
               'ai_engineer', 'ml_engineer', 'cybersecurity', 'cloud_engineer', 'devops_engineer'
           ], role_family) NULLS LAST, role_family) AS place
    FROM role_labels
    WHERE is_reported
),
sections AS (
    SELECT role_group, row_number() OVER (ORDER BY min(place))::INT AS group_position FROM placed GROUP BY role_group
)
SELECT role_family, role_label, role_group, group_position,
       row_number() OVER (ORDER BY group_position, place)::INT AS role_position
FROM placed JOIN sections USING (role_group)
