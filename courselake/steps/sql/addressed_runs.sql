SELECT course_run_id, course_reference_number, address.* FROM typed_run_row WHERE address_room_uuid IS NOT NULL
