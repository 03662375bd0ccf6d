"""Table writes: versioned publishes, partitioned appends, clustered layouts."""
