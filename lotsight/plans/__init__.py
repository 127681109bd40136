"""The queries and jobs, each a function from DataFrames to a DataFrame, with reference SQL
beside them (``<name>.sql``)."""
