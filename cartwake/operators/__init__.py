"""DataFrame transformations for the recovery workflow. They take no paths and never read the system clock."""
