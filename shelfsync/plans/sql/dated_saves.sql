-- The distinct token saves, with their expiry in UTC.
SELECT * EXCLUDE (part),
    try_cast(part.clock AS TIMESTAMP) - to_minutes(coalesce(
        try_cast(part.sign || part.hours AS INT) * 60 + try_cast(part.sign || part.minutes AS INT), 0
    )) AS expires_at
FROM (
    SELECT DISTINCT *,
        regexp_extract(
            token_expiry,
            '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?$',
            ['clock', 'sign', 'hours', 'minutes']
        ) AS part
    FROM token_saves
)
