"""Jobs that process uploaded CSV rosters."""
