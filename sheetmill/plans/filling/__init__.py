"""Form-filling jobs that generate field values and documents and keep both up to date."""
