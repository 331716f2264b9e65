SELECT * FROM {{landed_detail}}
