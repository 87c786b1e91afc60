"""The shop's layered data model, implemented as DataFrame transformations."""
