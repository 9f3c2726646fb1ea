SELECT * EXCLUDE (received_at, intakeChannel) FROM ({{rename_columns}})
