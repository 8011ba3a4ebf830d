WITH answers AS (
    SELECT DISTINCT ON (crawl_id, page_offset) crawl_id, page_offset, len(result_groups) AS count_groups,
           CASE WHEN reason IS NOT NULL THEN 'failed' WHEN count_groups = 0 THEN 'empty' ELSE 'loaded' END AS answer
    FROM judged_page ORDER BY _accessed_at DESC, response_id DESC
), requests AS (
    SELECT crawl_id, unnest(generate_series(floor(min(page_offset) / 24)::BIGINT * 24, max(page_offset) + 24, 24))
        AS page_offset
    FROM listing_pages GROUP BY 1
)
SELECT crawl_id, page_offset, ifnull(answer, 'unanswered') AS outcome, count_groups
FROM requests LEFT JOIN answers USING (crawl_id, page_offset)
QUALIFY page_offset <= min(page_offset) FILTER (outcome <> 'loaded') OVER (PARTITION BY crawl_id)
