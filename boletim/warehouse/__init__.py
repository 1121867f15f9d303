"""Storage layer: staging tables, the star schema, its views and database exports."""
