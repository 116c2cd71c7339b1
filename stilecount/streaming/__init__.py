"""Incremental and streaming maintenance of the daily tables as weekly files arrive."""
