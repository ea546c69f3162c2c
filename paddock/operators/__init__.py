"""DataFrame -> DataFrame operators of the race analytics jobs."""
