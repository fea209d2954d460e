"""Incremental maintenance of saved tables as new files arrive and messages are revised."""
