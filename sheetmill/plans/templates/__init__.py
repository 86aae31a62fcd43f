"""Jobs that process a collection of blank templates."""
