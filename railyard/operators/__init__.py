"""The individual jobs, each a ``DataFrame -> DataFrame`` function."""
