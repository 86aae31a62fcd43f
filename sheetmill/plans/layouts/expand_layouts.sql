SELECT form_id, slot, attr, field_name, seq, is_override, is_live FROM entries
