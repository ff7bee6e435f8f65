"""Statistical models of campaign performance, fitted and applied with aggregations and joins."""
