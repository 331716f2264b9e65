WITH sightings AS (
    SELECT try_cast(record ->> 'PERSON_ID' AS BIGINT) AS person_id, landed_at, {
        display_first_last: (record ->> 'DISPLAY_FIRST_LAST'),
        team_id: try_cast(record ->> 'TEAM_ID' AS BIGINT),
        rosterstatus: try_cast(record ->> 'ROSTERSTATUS' AS BIGINT)
    } AS state
    FROM {{checked_records}}
    WHERE feed = 'player_files' AND errors IS NULL
    QUALIFY row_number() OVER (PARTITION BY person_id, landed_at ORDER BY path DESC, position DESC) = 1
), changes AS (
    FROM sightings QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY person_id ORDER BY landed_at)
)
SELECT person_id, row_number() OVER life AS version, state.*,
       landed_at AS valid_from, lead(landed_at) OVER life AS valid_to
FROM changes
WINDOW life AS (PARTITION BY person_id ORDER BY landed_at)
