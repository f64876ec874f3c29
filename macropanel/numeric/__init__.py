"""Small numerical kernels run inside grouped Spark tasks, one series (or series and fold) at a time."""
