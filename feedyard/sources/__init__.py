"""Reading landed responses and snapshots, and fetching feeds over HTTP."""
