SELECT * FROM {{detail_plan}}
