"""Jobs that expand layouts and audit their field values against the templates."""
