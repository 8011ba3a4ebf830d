SELECT course_run_id, address.*, address_room_uuid FROM typed_run_row
