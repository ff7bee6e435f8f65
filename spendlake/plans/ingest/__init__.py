"""Plans that load raw rows and CSV exports into the event table."""
