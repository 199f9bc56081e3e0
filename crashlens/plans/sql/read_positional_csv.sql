SELECT line_id, delivery_id, file_kind, line_no, fields FROM delivered_fields
