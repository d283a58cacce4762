"""Credit-specific jobs: silver cleaning, the gold star, dashboards, checks and the refresh."""
