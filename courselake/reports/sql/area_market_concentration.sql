WITH shares AS (
    SELECT area_of_training_id, uen, sum(attendees) AS total,
           sum(attendees) / sum(sum(attendees)) OVER (PARTITION BY area_of_training_id) AS part
    FROM a_course JOIN typed_detail_row USING (ref) JOIN area_of USING (ref)
    WHERE uen <> '' AND area_of_training_id <> '' AND attendees > 0
    GROUP BY 1, 2
)
SELECT area_of_training_id, count(*) AS count_providers, sum(total)::BIGINT AS count_attendees,
       first(uen ORDER BY total DESC, uen) AS leader_uen, max(part) AS leader_share,
       list_sum(max(part, 5)) AS top_five_share, sum(part * part) AS concentration_index
FROM shares
GROUP BY 1
