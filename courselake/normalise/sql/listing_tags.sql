SELECT * FROM parsed_initiative_tags
