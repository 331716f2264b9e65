SELECT * FROM {{career_totals}}
