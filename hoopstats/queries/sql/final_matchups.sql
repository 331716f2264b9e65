SELECT * FROM {{finalists}}
