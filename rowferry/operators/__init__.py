"""DataFrame transformations, and jobs that write data and return a report."""
