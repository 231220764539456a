"""Reports built from a ``Warehouse``. The ``labels`` parameter always refers to the role label table."""
