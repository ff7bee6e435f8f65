"""Plans that compute approximate results from sketches, Bloom filters and samples."""
