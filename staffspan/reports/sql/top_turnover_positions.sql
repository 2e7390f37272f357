WITH s AS (SELECT * FROM $standing_rows WHERE on_strength),
arrived AS (
    SELECT n.position_no::VARCHAR AS position_ref, count(*) AS arrivals, count(DISTINCT n.person_id) AS persons
    FROM s n ANTI JOIN s p
        ON p.person_id = n.person_id AND p.empl_record = n.empl_record
       AND p.next_eff_date = n.eff_date AND p.position_no = n.position_no
    WHERE n.eff_date BETWEEN DATE '2021-01-01' AND n.extract_date
    GROUP BY ALL
)
SELECT
    branch_name, (row_number() OVER (PARTITION BY branch_name ORDER BY arrivals DESC, pn_id))::INT AS place,
    pn_id, arrivals, persons
FROM $approved_tracker JOIN arrived USING (position_ref)
QUALIFY place <= 10
