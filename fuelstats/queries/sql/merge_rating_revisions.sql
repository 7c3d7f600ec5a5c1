WITH winners AS (
    SELECT *
    FROM (
        SELECT config_id, revision_id, revised_at, change_kind, $typed_cells FROM rating_revisions
    )
    WHERE change_kind = 'delete' OR $in_range
    QUALIFY
        row_number() OVER (PARTITION BY config_id ORDER BY revised_at DESC, revision_id DESC) = 1
)
SELECT config_id, $clean_columns, revision_id AS last_revision_id
FROM winners
WHERE change_kind <> 'delete'
UNION ALL
SELECT * EXCLUDE (remarks), NULL FROM clean_typed_ratings ANTI JOIN winners USING (config_id)
