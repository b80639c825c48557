SELECT member_id AS title_id, member_value AS title_description FROM {{ build_dimensions }} WHERE dimension = 'title'
