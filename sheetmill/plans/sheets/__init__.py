"""Jobs that paginate rosters into sheets and run preflight checks before printing."""
