WITH counts AS (
    UNPIVOT (
        SELECT struct_pack(
            missing := count(*) - count(COLUMNS(*)),
            blank := count(nullif(if(
                typeof(COLUMNS(*)) = 'VARCHAR',
                COLUMNS(*)::VARCHAR IN ('', 'None'),
                COLUMNS(*)::VARCHAR = '[]'
            ), false))
        ) AS "\0"
        FROM warehouse_claims
    ) ON COLUMNS(*) INTO NAME column_name VALUE gaps
)
SELECT *, (null_count + blank_count) / nullif(row_count, 0) AS missing_share
FROM (
    SELECT column_name, (SELECT count(*) FROM warehouse_claims) AS row_count,
        gaps.missing AS null_count, gaps.blank AS blank_count
    FROM counts
)
