"""DataFrame-to-DataFrame transformations. They are independent of storage paths and expect normalised text."""
