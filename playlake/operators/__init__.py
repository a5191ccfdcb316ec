"""DataFrame transformations that parse responses into typed rows, then match and merge them."""
