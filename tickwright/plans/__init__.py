"""Jobs: compositions of sources, operators and sinks, each callable as (spark, folder)."""
