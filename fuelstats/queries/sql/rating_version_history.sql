WITH revised AS (
    SELECT DISTINCT config_id, revision_id, revised_at, change_kind, $typed_cells
    FROM rating_revisions
), happened AS (
    SELECT * EXCLUDE (remarks) FROM clean_typed_ratings
    UNION ALL BY NAME
    SELECT config_id, revision_id, revised_at, $clean_columns
    FROM revised
    WHERE change_kind <> 'delete' AND $in_range
    UNION ALL BY NAME
    SELECT config_id, revision_id, revised_at FROM revised WHERE change_kind = 'delete'
), periods AS (
    SELECT *, lead(revised_at) OVER (PARTITION BY config_id
                                     ORDER BY revised_at NULLS FIRST, revision_id) AS valid_to
    FROM happened
)
SELECT config_id,
       row_number() OVER (PARTITION BY config_id ORDER BY revised_at NULLS FIRST) AS version,
       revision_id, revised_at AS valid_from, valid_to,
       * EXCLUDE (config_id, revision_id, revised_at, valid_to)
FROM periods
WHERE combined_mpg IS NOT NULL AND coalesce(valid_to > revised_at, true)
