"""Source table readers and warehouse table storage."""
