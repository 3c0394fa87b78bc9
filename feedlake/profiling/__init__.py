"""Feed data profiling: schema drift, late arrivals, duplicates and approximate counts."""
