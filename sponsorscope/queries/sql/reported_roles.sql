SELECT role_family, role_label AS role, role_group FROM role_labels WHERE is_reported
