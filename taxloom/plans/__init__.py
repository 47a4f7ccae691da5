"""Jobs that modify the staging tables and the star schema."""
