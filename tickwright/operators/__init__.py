"""DataFrame operators: fetch resolution, request planning, merges, catalogue paging, bulk parsing."""
