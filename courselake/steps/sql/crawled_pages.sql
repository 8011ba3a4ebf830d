SELECT crawl_id, page_offset, body
FROM (SELECT DISTINCT ON (crawl_id, page_offset) *,
             floor(min(page_offset) OVER (PARTITION BY crawl_id) / 24) AS first_page
      FROM judged_page ORDER BY _accessed_at DESC, response_id DESC)
WHERE page_offset % 24 = 0 AND len(result_groups) > 0
QUALIFY page_offset / 24 = first_page + row_number() OVER (PARTITION BY crawl_id ORDER BY page_offset) - 1
