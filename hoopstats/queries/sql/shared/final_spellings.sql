-- The matchup texts of each final series.
SELECT season_id,
       flatten([[winner || venue || loser, loser || venue || winner] FOR venue IN [' vs. ', ' @ ']]) AS spellings
FROM {{finalists}}
