"""DataFrame transformations that scale to arbitrarily large groups."""
