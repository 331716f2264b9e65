SELECT rank, id, name, total FROM {{career_totals}} WHERE stat = 'ast'
