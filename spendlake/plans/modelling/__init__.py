"""Plans that fit and apply models."""
