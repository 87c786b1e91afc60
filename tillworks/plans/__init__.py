"""Jobs that build the warehouse: loading, staging, marts, quality-gated builds and incremental refreshes."""
