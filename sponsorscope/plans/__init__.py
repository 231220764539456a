"""DataFrame transformations that build the warehouse tables from the bronze layer."""
