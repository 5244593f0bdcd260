"""DataFrame transformations and the models that they fit."""
