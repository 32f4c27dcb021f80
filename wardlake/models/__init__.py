"""The warehouse models as plain DataFrame transformations: three staging models and five marts."""
