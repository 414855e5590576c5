"""DataFrame transformations that compose the operators for claims, payments, settlements and transfers."""
