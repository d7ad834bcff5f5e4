"""Structured Streaming forms of the collector's jobs.

The collector polled pages, diffed volume and appended rows in an endless loop; here the
same work runs as streaming queries over files arriving in the archive, with checkpoints
in the shared folder so a restart neither repeats nor loses rows.
"""
