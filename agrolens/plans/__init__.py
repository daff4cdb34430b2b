"""Jobs that compose operators into the queries of the warehouse."""
