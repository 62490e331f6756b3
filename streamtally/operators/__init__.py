"""DataFrame -> DataFrame operators; each works on tables and, where it is
row-wise or a plain aggregation, on streams too."""
