SELECT * FROM {{finals_rows}}
