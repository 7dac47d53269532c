"""Streaming versions of the lake layers and their aggregations.

Each ``start_*`` function starts one Structured Streaming query that writes to a lake and stores
its checkpoint there, so calling it again resumes where it stopped. The query processes all
available input and terminates, or keeps running if ``every`` specifies a trigger interval. The
``stream_*`` entry points run a query to completion and return the output table.

Reports can arrive years late and must never be dropped, so no query uses a watermark.
"""
