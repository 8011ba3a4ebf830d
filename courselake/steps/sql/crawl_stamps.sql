SELECT response_id, crawl_id, page_offset, crawled_at AS _accessed_at, TIMESTAMPTZ '2025-06-30 00:00:00+00' AS loaded_at
FROM judged_page JOIN loaded_page USING (response_id)
