-- Each record once per way in which it does not fit the schema.
SELECT
    row_id,
    unnest(list_where(
        ['too_few_fields', 'too_many_fields', 'bad_rating', 'bad_reviews'],
        [len(fields) < 13, len(fields) > 13] || [
            NOT regexp_full_match(
                coalesce(field, ''), '|NA|NaN|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'
            )
            FOR field IN [fields[3], fields[4]]
        ]
    )) AS problem,
    file_name,
    line_id,
    len(fields)::INTEGER AS n_fields
FROM {{csv_records}}
