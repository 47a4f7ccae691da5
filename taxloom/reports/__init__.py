"""Reports and audits for incoming files, the staging tables and the star schema."""
