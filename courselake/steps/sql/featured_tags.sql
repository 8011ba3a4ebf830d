SELECT * EXCLUDE (tag_source) FROM parsed_initiative_tags WHERE tag_source = 'featured'
