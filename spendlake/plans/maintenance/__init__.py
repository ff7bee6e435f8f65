"""Plans that keep published tables up to date."""
