SELECT response_id, group_index,
       raw_text(doc -> '$.Course_Quality_NumberOfRespondents') AS quality_count_respondents,
       raw_text(doc -> '$.Course_Quality_Stars_Rating') AS quality_rating_out_of_5,
       type_name(doc -> '$.Course_Quality_NumberOfRespondents') AS quality_count_respondents_type,
       type_name(doc -> '$.Course_Quality_Stars_Rating') AS quality_rating_out_of_5_type
FROM listed_group
