-- Distinct counts of the clean catalog; wrapping a value in a list makes null count.
UNPIVOT (
    SELECT
        count(DISTINCT [app]) AS "Distinct App",
        count(DISTINCT [category]) AS "Distinct Category",
        count(DISTINCT [content_rating]) AS "Distinct Content Rating",
        count(DISTINCT [android_ver]) AS "Distinct Android Version",
        count(DISTINCT [genres]) AS "Distinct Genres"
    FROM {{catalog_clean}}
) ON COLUMNS(*) INTO NAME label VALUE total
