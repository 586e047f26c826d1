"""DataFrame transformations for the app catalog."""
