WITH RECURSIVE s AS MATERIALIZED (SELECT * FROM $standing_rows WHERE position_no IS NOT NULL),
moves AS (
    SELECT DISTINCT a.position_no AS here, b.position_no AS there
    FROM s a JOIN s b ON a.person_id = b.person_id AND a.empl_record = b.empl_record AND a.next_eff_date = b.eff_date
), links AS MATERIALIZED (SELECT * FROM moves UNION SELECT there, here FROM moves),
reach AS (
    SELECT DISTINCT position_no, position_no AS reached FROM s
    UNION
    SELECT position_no, there FROM reach JOIN links ON here = reached
)
SELECT position_no, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY 1
