-- The valid records of the current files.
SELECT * FROM {{checked_records}} WHERE is_current AND errors IS NULL
