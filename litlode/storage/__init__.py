"""Storage for job stages, quarantined rows and intermediate tables."""
