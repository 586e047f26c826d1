-- The enclosing statement's `subjects`, scored by its table of `effects`.
SELECT subjects.*, c.mu + c.effect + i.effect + g.effect AS pred
FROM subjects
LEFT JOIN effects AS c
    ON c.factor = 'category' AND c.level_text IS NOT DISTINCT FROM category
LEFT JOIN effects AS i
    ON i.factor = 'installs' AND i.level_text IS NOT DISTINCT FROM installs::VARCHAR
LEFT JOIN effects AS g
    ON g.factor = 'genres' AND g.level_text IS NOT DISTINCT FROM genres
