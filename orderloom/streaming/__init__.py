"""Streaming jobs that incrementally update warehouse tables as files arrive.

Each job takes an input folder, a warehouse location and a `Pace`. By default it processes
all available files, stops and returns its table; subsequent runs process only new files. Results
are independent of arrival order and micro-batch boundaries, and late data is never dropped.
"""
