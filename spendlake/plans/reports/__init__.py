"""Plans that report on the stored events."""
