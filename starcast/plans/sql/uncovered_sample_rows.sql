-- The drawn rows that have a level which no undrawn row has.
SELECT row_id, app, category, installs, genres, new_category, new_installs, new_genres
FROM {{drawn_catalog}}
WHERE new_category OR new_installs OR new_genres
