"""DataFrame-to-DataFrame transformations that neither read from nor write to a warehouse."""
