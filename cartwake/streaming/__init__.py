"""Streaming jobs that incrementally update tables as files arrive. Each resumes exactly where it stopped."""
