"""Plans that audit the data quality of deliveries and stored events."""
