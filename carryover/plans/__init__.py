"""Business rules for the conversion, implemented as DataFrame transformations."""
