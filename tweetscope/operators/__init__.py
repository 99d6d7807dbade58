"""DataFrame -> DataFrame analyses of the message tables.

Operators only build lazy plans: they never collect, cache, create sessions
or change session settings. Only ``network`` and ``hashtags`` work in rounds,
which they store in a folder given by the caller. Each one states the columns it returns.
"""
