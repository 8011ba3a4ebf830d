WITH stops AS (
    SELECT DISTINCT ON (crawl_id) crawl_id, page_offset AS stop_offset, ifnull(reason, 'empty') AS stop_reason
    FROM judged_page WHERE ifnull(len(result_groups), 0) = 0
    ORDER BY stop_offset, stop_reason
), gaps AS (
    SELECT crawl_id, len([n FOR n IN range(list_min(numbers), list_max(numbers)) IF n NOT IN numbers]) AS count_gaps
    FROM (SELECT crawl_id, list(page_offset // 24) AS numbers FROM listing_pages LEFT JOIN stops USING (crawl_id)
          WHERE ifnull(page_offset <= stop_offset, true) GROUP BY 1)
)
SELECT crawl_id, stop_offset, stop_reason, count(*) AS count_pages, count_gaps,
       ifnull(sum(len(result_groups)) FILTER (crawled_at IS NOT NULL), 0)::BIGINT AS groups_loaded,
       ifnull(sum(len(result_groups)) FILTER (crawled_at IS NULL), 0)::BIGINT AS groups_cut_off
FROM judged_page LEFT JOIN loaded_page USING (response_id) LEFT JOIN stops USING (crawl_id) JOIN gaps USING (crawl_id)
GROUP BY crawl_id, stop_offset, stop_reason, count_gaps
