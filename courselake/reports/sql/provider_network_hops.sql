WITH RECURSIVE providers AS (
    SELECT uen, count(*) AS n FROM a_course WHERE uen <> '' GROUP BY 1
), reached (uen, hops, via_uen) USING KEY (uen) AS (
    (SELECT uen, 0, NULL::VARCHAR FROM providers ORDER BY n DESC, uen LIMIT 1)
    UNION ALL
    SELECT b.uen, min(hops) + 1, min(a.uen)
    FROM reached JOIN on_staff a USING (uen) JOIN on_staff b USING (trainer_uuid)
    WHERE b.uen NOT IN (SELECT uen FROM recurring.reached)
    GROUP BY 1
)
SELECT uen AS training_partner_uen, hops, via_uen FROM providers LEFT JOIN reached USING (uen)
